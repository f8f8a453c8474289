"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

SYMBOL = "stock_symbol"
TIME = "local_time"
SEQ = "seq"
PRICES = ["open", "high", "low", "close"]
OHLCV = PRICES + ["volume"]

# Candle rows as the jobs use them: the seven payload fields plus arrival order.
CANDLE_COLUMNS = [SYMBOL, TIME, SEQ] + OHLCV

# The nine indicator columns, in the order they are published.
INDICATOR_COLUMNS = ["SMA_5", "EMA_10", "delta", "gain", "loss",
                     "avg_gain_10", "avg_loss_10", "rs", "RSI_10"]

# Rows of the batch signal job: candle fields, seq, indicators and the label.
SIGNAL_COLUMNS = CANDLE_COLUMNS + INDICATOR_COLUMNS + ["signal"]

SIGNAL_SCHEMA = T.StructType([
    T.StructField(SYMBOL, T.StringType()), T.StructField(TIME, T.TimestampNTZType()), T.StructField(SEQ, T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in OHLCV + INDICATOR_COLUMNS], T.StructField("signal", T.StringType())])

# The 17 published fields of a signal message (no seq).
SIGNAL_MESSAGE_FIELDS = [SYMBOL, TIME] + OHLCV + INDICATOR_COLUMNS + ["signal"]

# Raw message records as a topic consumer sees them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Candle archive rows.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField(SYMBOL, T.StringType()),
    T.StructField(TIME, T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in OHLCV],
    T.StructField(SEQ, T.LongType()),
])

# Logged calls to the candle-history API.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("from_ts", T.LongType()),
    T.StructField("to_ts", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# A signal row as stored in the day-partitioned signal table.
SIGNAL_TABLE_COLUMNS = SIGNAL_COLUMNS + ["topic", "day"]
SIGNAL_TABLE_SCHEMA = T.StructType([*SIGNAL_SCHEMA, T.StructField("topic", T.StringType()), T.StructField("day", T.DateType())])
# What the signal stream stores: the micro-batch and signal before it, too.
EMITTED_SCHEMA = T.StructType([*SIGNAL_SCHEMA, T.StructField("batch_id", T.LongType())])
