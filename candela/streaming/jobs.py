"""Structured Streaming jobs over candle message records.

The signal job reads message records as a stream (Kafka in production, or a
folder of Parquet record files replaying logged messages), parses candles,
and keeps per-symbol history in checkpointed state
(:mod:`candela.streaming.state`). Each micro-batch's new rows are written
first to the signal topic and then to the day-partitioned signal table.
Both writes are keyed by the micro-batch (epoch) id and replace what an
earlier attempt of the same epoch wrote, so a batch that failed half-way and
is replayed after a restart leaves each row exactly once. A failed write
raises and fails the batch.

Logical batches are broker-time minutes. A micro-batch may hold several of
them; results do not depend on how micro-batches are cut as long as a
broker minute is not split across two of them. Replays written by
:func:`append_replay_slice` never split one; for a source that can,
:mod:`candela.streaming.service` hands over whole minutes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candela.schemas import EMITTED_SCHEMA, MESSAGE_SCHEMA, OHLCV, SEQ, SIGNAL_COLUMNS, SYMBOL, TIME
from candela.session import read_written, ship_package
from candela.sinks import jdbc
from candela.sinks import table as table_sink
from candela.sinks import topic as topic_sink
from candela.sources.archive import nan_to_null
from candela.sources.messages import one_row, parsed_payload, payload_fields, usable_candles
from candela.streaming import state
from candela.streaming.state import INPUT_COLUMNS, OUTPUT_SCHEMA, SUMMARY_OUTPUT_SCHEMA

# Spark's process starts a Python worker that doesn't get the shipped package, so the state's code travels with the query.
cloudpickle.register_pickle_by_value(state)


def broker_minute(ts_col: str = "timestamp"):
    """UTC minute number of a broker timestamp: the logical batch id."""
    return F.floor(F.unix_micros(F.col(ts_col)) / 60_000_000).cast("long")


def wall_micros(col: str = TIME):
    """A zone-less wall-clock time as microseconds since 1970-01-01 (no zone involved).

    Built from the calendar day and the time of day, so no conversion through
    the session time zone (whose offset changes would shift the result) occurs.
    """
    t = F.col(col)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return seconds * 1_000_000


SIGNAL_TOPIC = "signals_topic"


def candle_topics(signal_topic: str = SIGNAL_TOPIC) -> str:
    """A pattern for the topics of candle messages: all that end in ``_topic``, but for the one the signals go to."""
    return rf"(?!{re.escape(signal_topic)}$).*_topic"


# --- sources -----------------------------------------------------------------------------------

def read_message_stream(spark: SparkSession, source_dir: str | None = None,
                        kafka_servers: str | None = None, topics: str | None = None,
                        most_per_batch: int | None = None, signal_topic: str = SIGNAL_TOPIC) -> DataFrame:
    """Message records as a stream, from the earliest offset.

    With Kafka servers, every topic matching ``topics`` (a subscribe pattern; by default all candle
    topics but ``signal_topic``) is read as one stream; otherwise Parquet record files in ``source_dir``.
    ``most_per_batch`` limits a micro-batch to so many records, or files.
    """
    reader = spark.readStream
    if most_per_batch:
        reader = reader.option("maxOffsetsPerTrigger" if kafka_servers else "maxFilesPerTrigger", most_per_batch)
    if kafka_servers:
        return (reader.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribePattern", topics or candle_topics(signal_topic)).option("startingOffsets", "earliest")
                .load().select("key", "value", "topic", "partition", "offset", "timestamp"))
    return reader.schema(MESSAGE_SCHEMA).parquet(source_dir)


def append_replay_slice(messages: DataFrame, source_dir: str, first_minute: int | None = None,
                        end_minute: int | None = None) -> None:
    """Append the records of broker minutes [first_minute, end_minute) to a replay folder.

    Slices hold whole broker minutes, so a replay never splits a logical batch.
    """
    m = broker_minute()
    rows = messages
    if first_minute is not None:
        rows = rows.filter(m >= first_minute)
    if end_minute is not None:
        rows = rows.filter(m < end_minute)
    rows.write.mode("append").parquet(source_dir)


def state_input(messages: DataFrame) -> DataFrame:
    """Rows for the state function: one per usable candle, with its broker minute."""
    recs = messages.select("topic", "partition", F.col("offset").alias(SEQ), broker_minute().alias("batch_id"),
                           "value", parsed_payload(F.col("value")).alias("_payload"))
    cand = usable_candles(recs.select("topic", "partition", SEQ, "batch_id",
                                      one_row(payload_fields(F.col("_payload"), F.col("value")))))
    return cand.select(SYMBOL, wall_micros().alias("t"), SEQ, "topic", "partition", *OHLCV,
                       F.lit(False).alias("archive"), "batch_id")


def archive_state_input(archive: DataFrame) -> DataFrame:
    """Archive candles as history rows that sort before every message batch."""
    rows = archive.filter(F.col(SYMBOL).isNotNull() & F.col(TIME).isNotNull())
    rows = nan_to_null(rows, OHLCV)
    return rows.select(SYMBOL, wall_micros().alias("t"), SEQ, F.lit(None).cast("string").alias("topic"),
                       F.lit(None).cast("int").alias("partition"), *OHLCV, F.lit(True).alias("archive"),
                       F.lit(-1).cast("long").alias("batch_id"))


#: Map state needs the RocksDB store; with a changelog, a micro-batch uploads only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: Partitions of the state for each core. Every micro-batch starts a Python process for each of them, which takes longer
#: than the candles of a small one, while several for each core even out symbols of different sizes.
STATE_PARTITIONS_PER_CORE = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def signal_stream(inputs: DataFrame, bound_minutes: int | None = None, hourly: bool = False) -> DataFrame:
    """Emitted signal rows (``kind='signal'``) and rejected late candles (``kind='too_late'``).

    With ``hourly``, also the summaries of the hours that a micro-batch changed (``kind='hour'``).
    """
    spark = inputs.sparkSession
    ship_package(spark)
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    processor, schema = (state.SummaryProcessor, SUMMARY_OUTPUT_SCHEMA) if hourly else (state.SignalProcessor, OUTPUT_SCHEMA)
    return (inputs.select(*INPUT_COLUMNS).mapInArrow(state.pack, state.PACKED_SCHEMA).groupBy(SYMBOL)
            .transformWithStateInPandas(processor(bound_minutes), schema, "Append", "None"))


# --- sinks per micro-batch ---------------------------------------------------------------------

@dataclass
class SignalSinks:
    """Where each micro-batch goes. Paths are folders in the shared file system."""
    table_path: str
    topic: topic_sink.TopicSink | None = None
    topic_name: str = SIGNAL_TOPIC
    late_path: str | None = None
    hourly_path: str | None = None
    extra: list[Callable[[DataFrame, int], None]] = field(default_factory=list)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            signals = batch.filter(F.col("kind") == "signal").drop("kind")
            if self.topic is not None:
                self.topic.publish_epoch(topic_sink.signal_messages(signals, self.topic_name), epoch_id)
            rows = table_sink.table_rows(signals, extra=["batch_id", "previous_signal"]).withColumn(
                "epoch", F.lit(epoch_id).cast("long"))
            table_sink.write_days(rows, self.table_path, ["day", "epoch"])
            if self.late_path:
                late = batch.filter(F.col("kind") == "too_late").select(SYMBOL, TIME, SEQ, "batch_id")
                late.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.late_path)
            if self.hourly_path:
                write_changed_hours(batch.filter(F.col("kind") == "hour"), self.hourly_path, epoch_id)
            for writer in self.extra:
                writer(signals, epoch_id)
        finally:
            batch.unpersist()


def start_signal_stream(inputs: DataFrame, sinks: SignalSinks, checkpoint: str, bound_minutes: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Start the signal stream: with ``every`` (such as ``"1 minute"``) it goes on until stopped.

    Without it, the query ends after everything available now.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return write_signals(signal_stream(inputs, bound_minutes, sinks.hourly_path is not None), sinks, checkpoint, trigger)


def write_signals(emitted: DataFrame, sinks: SignalSinks, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the rows of :func:`signal_stream` to the sinks; without a trigger, those available now.

    A new checkpoint gets ``STATE_PARTITIONS_PER_CORE`` partitions of state, at most the session's shuffle partitions.
    An existing one keeps the number it has.
    """
    spark = emitted.sparkSession
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        # The query runs in a copy of the session, made as it starts.
        return (emitted.writeStream.foreachBatch(sinks).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def run_signal_stream(spark: SparkSession, inputs: DataFrame, sinks: SignalSinks, checkpoint: str,
                      bound_minutes: int | None = None) -> None:
    """Run the signal stream over everything available now, then stop."""
    start_signal_stream(inputs, sinks, checkpoint, bound_minutes).awaitTermination()


def next_epoch(spark: SparkSession, checkpoint: str) -> int:
    """The id that the next micro-batch of the query checkpointed at ``checkpoint`` gets; all before it are complete."""
    try:
        commits = spark.read.text(checkpoint + "/commits").inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    ids = [int(p.rsplit("/", 1)[-1]) for p in commits if p.rsplit("/", 1)[-1].isdigit()]
    return max(ids, default=-1) + 1


def read_emitted(spark: SparkSession, table_path: str) -> DataFrame:
    """The signal table written by the stream: every emitted row with its batch id."""
    return read_written(spark, table_path, EMITTED_SCHEMA).select(*SIGNAL_COLUMNS, "batch_id")


# --- per-batch table updates -------------------------------------------------------------------

def _previous_version(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    try:
        versions = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    before = versions.filter(F.col("version") < epoch_id)
    last = before.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return before.filter(F.col("version") == last).drop("version")


def _write_version(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn("version", F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))


def read_latest_version(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    versions = read_written(spark, path, schema)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == last).drop("version")


def snapshot_updater(path: str) -> Callable[[DataFrame, int], None]:
    """Keep the newest emitted row per symbol; a new version of the table per batch."""
    cols = SIGNAL_COLUMNS + ["batch_id"]

    def update(signals: DataFrame, epoch_id: int) -> None:
        spark = signals.sparkSession
        cand = signals.select(*cols)
        prev = _previous_version(spark, path, epoch_id)
        if prev is not None:
            cand = prev.select(*cols).unionByName(cand)
        rest = [c for c in cols if c != SYMBOL]
        newest = (cand.groupBy(SYMBOL).agg(F.max_by(F.struct(*rest), F.col(TIME)).alias("r"))
                  .select(SYMBOL, *[F.col("r." + c).alias(c) for c in rest]))
        _write_version(newest, path, epoch_id)

    return update


def alert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Publish rows whose signal turned to BUY or SELL since the symbol's previous emitted row."""

    def write(signals: DataFrame, epoch_id: int) -> None:
        turned = F.col("signal").isin("BUY", "SELL") & ~F.col("signal").eqNullSafe(F.col("previous_signal"))
        alerts = signals.filter(turned).select(SYMBOL, TIME, "batch_id", "signal", "previous_signal", "close")
        (alerts.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))

    return write


def jdbc_appender(url: str, table: str, properties: dict | None = None) -> Callable[[DataFrame, int], None]:
    """Append each batch's rows to a relational table, in one transaction; a batch that runs again adds only what is missing.

    The table must exist (:func:`candela.sinks.jdbc.create_table`).
    """
    columns = [c for c in SIGNAL_COLUMNS if c != SEQ]

    def write(signals: DataFrame, epoch_id: int) -> None:
        rows = table_sink.table_rows(signals).select(*columns)
        jdbc.append_atomic(jdbc.missing_rows(rows, url, table, SYMBOL, TIME, properties), url, table, properties)

    return write


HOURLY_SCHEMA = (f"{SYMBOL} string, hour timestamp_ntz, open double, high double, low double, close double, volume double, "
                 "return double, n_candles long, n_buy long, n_sell long, n_hold long, day date, epoch long")


def write_changed_hours(hours: DataFrame, path: str, epoch_id: int) -> None:
    """Add a micro-batch's new summaries of the hours it changed; those of other hours stay as they are."""
    growth = F.when(F.col("first_close") != 0, F.col("close") / F.col("first_close") - 1)
    rows = hours.select(SYMBOL, F.col(TIME).alias("hour"), "open", "high", "low", "close", "volume", growth.alias("return"),
                        "n_candles", "n_buy", "n_sell", "n_hold", F.to_date(TIME).alias("day"),
                        F.lit(epoch_id).cast("long").alias("epoch"))
    table_sink.write_days(rows, path, ["day", "epoch"])


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each symbol and hour."""
    hours = read_written(spark, path, HOURLY_SCHEMA)
    rest = [c for c in hours.columns if c not in (SYMBOL, "hour", "day", "epoch")]
    return (hours.groupBy(SYMBOL, "hour").agg(F.max_by(F.struct(*rest), "epoch").alias("newest"))
            .select(SYMBOL, "hour", "newest.*"))
