"""Batch signal runs over candle messages and the candle archive.

The batch signal job answers the project's question for a whole table at
once: for each symbol and minute, the candle with its SMA(5), EMA(10),
RSI(10) and BUY / SELL / HOLD signal. Its result equals one streaming
micro-batch holding the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.indicators import (add_ema, chunked_series, full_frame_mean, gain_of, indicators_by_symbol,
                                          loss_of, plan_chunks, price_delta, relative_strength, rsi_of)
from candela.operators.series import HALO, NN_BEFORE, RANK_IN_TIME, ROWS_IN_TIME, series_window
from candela.operators.signals import trade_signal
from candela.plans.ingest import BACKFILL_CANDLES_SQL
from candela.plans.quality import reasons_sql, rule_reasons
from candela.schemas import OHLCV, SEQ, SIGNAL_COLUMNS, SYMBOL, TIME
from candela.sources.archive import archive_candles
from candela.sources.messages import PARSE_CANDLES_SQL, message_candles, parse_candles, usable_candles

def indicator_sql(source: str, order: str, sma_n: int = 5, span: int = 10, rsi_n: int = 10) -> str:
    """Reference SQL (DuckDB dialect) adding the nine indicators and the signal to ``source``.

    ``source`` names a relation with ``stock_symbol``, ``local_time`` and
    ``close``; each symbol's series is ordered by ``local_time`` then ``order``.
    EMA is the recurrence folded over each row's last 200 rows (NULL closes
    decay the old weight; the fold is seeded at the frame's first close).
    """
    a, keep = 2.0 / (span + 1), 1.0 - 2.0 / (span + 1)
    w = f"PARTITION BY stock_symbol ORDER BY local_time, {order}"
    return f"""
WITH i1 AS (
  SELECT *,
    CASE WHEN count(close) OVER ({w} ROWS BETWEEN {sma_n - 1} PRECEDING AND CURRENT ROW) = {sma_n}
         THEN avg(close) OVER ({w} ROWS BETWEEN {sma_n - 1} PRECEDING AND CURRENT ROW) END AS SMA_5,
    close - lag(close) OVER ({w}) AS delta,
    count(close) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _seen,
    list_reduce(list(struct_pack(x := close)) OVER ({w} ROWS BETWEEN 200 PRECEDING AND CURRENT ROW),
      lambda acc, e: CASE
        WHEN acc.y IS NULL THEN CASE WHEN e.x IS NULL THEN acc ELSE struct_pack(y := e.x, w := 1.0::DOUBLE) END
        WHEN e.x IS NULL THEN struct_pack(y := acc.y, w := acc.w * {keep!r})
        ELSE struct_pack(y := (acc.w * {keep!r} * acc.y + {a!r} * e.x) / (acc.w * {keep!r} + {a!r}),
                         w := 1.0::DOUBLE) END,
      struct_pack(y := NULL::DOUBLE, w := 1.0::DOUBLE)).y AS _ema_y
  FROM {source}),
i2 AS (
  SELECT *, CASE WHEN _seen >= {span} THEN _ema_y END AS EMA_10,
    CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
    CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss
  FROM i1),
i3 AS (
  SELECT *,
    CASE WHEN count(gain) OVER ({w} ROWS BETWEEN {rsi_n - 1} PRECEDING AND CURRENT ROW) = {rsi_n}
         THEN avg(gain) OVER ({w} ROWS BETWEEN {rsi_n - 1} PRECEDING AND CURRENT ROW) END AS avg_gain_10,
    CASE WHEN count(loss) OVER ({w} ROWS BETWEEN {rsi_n - 1} PRECEDING AND CURRENT ROW) = {rsi_n}
         THEN avg(loss) OVER ({w} ROWS BETWEEN {rsi_n - 1} PRECEDING AND CURRENT ROW) END AS avg_loss_10
  FROM i2),
i4 AS (SELECT *, CASE WHEN avg_loss_10 <> 0 THEN avg_gain_10 / avg_loss_10 END AS rs FROM i3),
i5 AS (SELECT *, 100 - 100 / (1 + rs) AS RSI_10 FROM i4)
SELECT * EXCLUDE (_seen, _ema_y),
  CASE WHEN SMA_5 IS NULL OR EMA_10 IS NULL OR RSI_10 IS NULL THEN 'HOLD'
       WHEN SMA_5 > EMA_10 AND RSI_10 < 70 THEN 'BUY'
       WHEN SMA_5 < EMA_10 AND RSI_10 > 30 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM i5
"""


_SIGNAL_SELECT = ("stock_symbol, local_time, seq, open, high, low, close, volume, SMA_5, EMA_10, delta, gain, "
                  "loss, avg_gain_10, avg_loss_10, rs, RSI_10, signal")
_USABLE_SQL = "SELECT * FROM typed WHERE stock_symbol IS NOT NULL AND stock_symbol <> '' AND local_time IS NOT NULL"

# Reference SQL (DuckDB dialect) for batch_signals: the whole run stated
# independently of the Spark plan (parse, indicators over every revision, last
# revision per minute).
BATCH_SIGNALS_SQL = f"""
WITH typed AS ({PARSE_CANDLES_SQL}),
candles AS ({_USABLE_SQL}),
ind AS ({indicator_sql("candles", 'seq, topic, "partition"')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol, local_time
                                        ORDER BY seq DESC, topic DESC, "partition" DESC) AS _rk FROM ind)
SELECT {_SIGNAL_SELECT} FROM ranked WHERE _rk = 1
"""

# Reference SQL (DuckDB dialect) for dedup_first_signals: collapse to the last
# revision per minute first, then the indicators over one row per minute.
DEDUP_FIRST_SIGNALS_SQL = f"""
WITH typed AS ({PARSE_CANDLES_SQL}),
candles AS ({_USABLE_SQL}),
latest AS (SELECT * EXCLUDE (_rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol, local_time
                               ORDER BY seq DESC, topic DESC, "partition" DESC) AS _rk FROM candles) WHERE _rk = 1),
ind AS ({indicator_sql("latest", 'seq, topic, "partition"')})
SELECT {_SIGNAL_SELECT} FROM ind
"""

# Reference SQL (DuckDB dialect) for the cleaned candle archive.
ARCHIVE_CANDLES_SQL = """
SELECT stock_symbol, local_time, seq,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM (SELECT DISTINCT ON (seq) * FROM minute_candles)
WHERE stock_symbol IS NOT NULL AND local_time IS NOT NULL
"""

# Reference SQL (DuckDB dialect) for indicators (and signal) over the archive.
ARCHIVE_SIGNALS_SQL = f"""
WITH arch AS ({ARCHIVE_CANDLES_SQL})
SELECT * FROM ({indicator_sql("arch", "seq")})
"""

# Reference SQL (DuckDB dialect) for archive_plus_live_signals.
def archive_plus_live_sql(sma_n: int = 5, span: int = 10, rsi_n: int = 10) -> str:
    return f"""
WITH typed AS ({PARSE_CANDLES_SQL}),
candles AS ({_USABLE_SQL}),
arch AS ({ARCHIVE_CANDLES_SQL}),
series AS (
  SELECT stock_symbol, local_time, 0 AS _src, seq, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition",
         open, high, low, close, volume FROM arch
  UNION ALL
  SELECT stock_symbol, local_time, 1 AS _src, seq, topic, "partition", open, high, low, close, volume FROM candles),
ind AS ({indicator_sql("series", '_src, seq, topic, "partition"', sma_n, span, rsi_n)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol, local_time
                                        ORDER BY _src DESC, seq DESC, topic DESC, "partition" DESC) AS _rk FROM ind)
SELECT {_SIGNAL_SELECT}, CASE WHEN _src = 0 THEN 'archive' ELSE 'message' END AS source FROM ranked WHERE _rk = 1
"""


ARCHIVE_PLUS_LIVE_SIGNALS_SQL = archive_plus_live_sql()

# Reference SQL (DuckDB dialect) for full_history_rebuild.
FULL_HISTORY_REBUILD_SQL = f"""
WITH typed AS ({PARSE_CANDLES_SQL}),
candidates AS (
  SELECT 1 AS rank, 'archive' AS source, stock_symbol, local_time, seq, open, high, low, close, volume FROM minute_candles
  UNION ALL SELECT 2, 'message', stock_symbol, local_time, seq, open, high, low, close, volume FROM typed
  UNION ALL SELECT 3, 'api', stock_symbol, local_time, epoch_s, open, high, low, close, volume FROM ({BACKFILL_CANDLES_SQL})),
kept AS (
  SELECT DISTINCT ON (stock_symbol, local_time) * FROM candidates
  WHERE len({reasons_sql("coalesce(stock_symbol, '') = '' OR local_time IS NULL")}) = 0
  ORDER BY stock_symbol, local_time, rank, seq DESC)
SELECT * EXCLUDE (rank, seq), CAST(local_time AS DATE) AS day FROM ({indicator_sql("kept", "seq")})
"""


def strategy_growth_sql(sma_n: int, span: int, rsi_n: int) -> str:
    """Reference SQL (DuckDB dialect) for one combination of strategy_parameter_search: symbols that trade."""
    return f"""
WITH trades AS (
  SELECT stock_symbol, local_time, close, signal, lag(signal) OVER w AS before, lag(close) OVER w AS entry
  FROM (SELECT *, lag(signal) OVER (PARTITION BY stock_symbol ORDER BY local_time) AS last_signal
        FROM ({archive_plus_live_sql(sma_n, span, rsi_n)}) WHERE signal <> 'HOLD' AND close > 0 AND isfinite(close))
  WHERE last_signal IS DISTINCT FROM signal
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY local_time))
SELECT stock_symbol, count(*) AS n_trades, product(close / entry) AS growth
FROM trades WHERE signal = 'SELL' AND before = 'BUY' GROUP BY stock_symbol
"""


# Reference SQL (DuckDB dialect) for incremental_signal_run's output rows.
INCREMENTAL_SIGNAL_RUN_SQL = f"""
SELECT * FROM ({BATCH_SIGNALS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM emitted_keys k
                  WHERE k.stock_symbol = s.stock_symbol AND k.local_time = s.local_time)
"""


# Series order inside one minute: arrival (offset), then the record's topic and
# partition so that the order is total; landed copies share all three.
MESSAGE_ORDER = [SEQ, "topic", "partition"]


def with_signal(df: DataFrame) -> DataFrame:
    return df.withColumn("signal", trade_signal(F.col("SMA_5"), F.col("EMA_10"), F.col("RSI_10")))


def last_per_time(df: DataFrame) -> DataFrame:
    """Keep the last row of each (symbol, time) in series order (the highest seq)."""
    return df.filter(F.col(RANK_IN_TIME) == F.col(ROWS_IN_TIME) - 1)


def stage(df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (no-op without a path).

    The series operator reads its input twice (rows, and per-minute counts);
    staging parsed candles once avoids parsing every JSON payload twice and
    cuts the lineage at a table in the shared folder.
    """
    if not path:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def message_signal_rows(messages: DataFrame, chunk_rows: int | None = None,
                        stage_path: str | None = None) -> DataFrame:
    """Every usable message candle with indicators and signal (revisions included)."""
    candles = stage(message_candles(messages), stage_path)
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    ind = indicators_by_symbol(candles, SYMBOL, TIME, MESSAGE_ORDER, copies_share=MESSAGE_ORDER, **kw)
    return with_signal(ind)


def batch_signals(messages: DataFrame, chunk_rows: int | None = None,
                  stage_path: str | None = None) -> DataFrame:
    """One row per (symbol, minute): the last revision with indicators over all revisions.

    Each symbol (exact text) is one series ordered by minute, then arrival.
    Every revision of a minute takes a place in the indicator frames; the
    row kept for a minute is the one with the highest seq.
    """
    rows = message_signal_rows(messages, chunk_rows, stage_path)
    return last_per_time(rows).select(*SIGNAL_COLUMNS)


def dedup_first_signals(messages: DataFrame, chunk_rows: int | None = None,
                        stage_path: str | None = None) -> DataFrame:
    """Signals over one row per (symbol, minute): its last revision only.

    Collapsing first means repeated polls of a minute do not take window
    places. The collapse is a partial aggregation, so a busy minute is merged
    map-side before the shuffle.
    """
    candles = stage(usable_candles(parse_candles(messages, dedup=False)), stage_path)
    order = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    latest = (candles.groupBy(SYMBOL, TIME)
              .agg(F.max_by(F.struct(*MESSAGE_ORDER, *OHLCV), order).alias("r"))
              .select(SYMBOL, TIME, *[F.col("r." + c).alias(c) for c in MESSAGE_ORDER + OHLCV]))
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    ind = indicators_by_symbol(latest, SYMBOL, TIME, MESSAGE_ORDER, **kw)
    return with_signal(ind).select(*SIGNAL_COLUMNS)


def archive_signal_rows(archive: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Every cleaned archive row with the nine indicators and signal."""
    candles = archive_candles(archive, dedup=False)
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    ind = indicators_by_symbol(candles, SYMBOL, TIME, [SEQ], copies_share=[SEQ], **kw)
    return with_signal(ind)


#: Series order inside one minute over archive and messages.
BOTH_ORDER = ["_src"] + MESSAGE_ORDER


def archive_then_live(archive: DataFrame, messages: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Archive and message candles together, to be ordered by :data:`BOTH_ORDER`."""
    arch = (archive_candles(archive, dedup=False)
            .withColumns({"_src": F.lit(0), "topic": F.lit(None).cast("string"),
                          "partition": F.lit(None).cast("int")}))
    live = stage(message_candles(messages), stage_path).withColumn("_src", F.lit(1))
    cols = [SYMBOL, TIME, *BOTH_ORDER, *OHLCV]
    return arch.select(*cols).unionByName(live.select(*cols))


def signals_by_lengths(candles: DataFrame, order: list[str], sma_ns: list[int], spans: list[int],
                       rsi_ns: list[int]) -> DataFrame:
    """The signals of every combination of indicator lengths, from one pass over the series.

    One row per (symbol, minute), its last: ``stock_symbol, local_time, close`` and
    ``signals``, an array of ``s, e, r, signal``.
    """
    size, halo = plan_chunks(sma_ns, spans, rsi_ns)
    rows = chunked_series(candles, SYMBOL, TIME, order, "close", halo, size, copies_share=order)
    close, w = F.col("close"), series_window(SYMBOL)
    seen = F.col(NN_BEFORE) + close.isNotNull().cast("int")
    rows = rows.withColumn("_delta", price_delta(close, w))
    rows = rows.withColumns({"_gain": gain_of(F.col("_delta")), "_loss": loss_of(F.col("_delta"))})
    rows = rows.withColumns({f"_sma{n}": full_frame_mean(close, n, w) for n in sma_ns}
                            | {f"_rsi{n}": rsi_of(relative_strength(full_frame_mean(F.col("_gain"), n, w),
                                                                    full_frame_mean(F.col("_loss"), n, w)))
                               for n in rsi_ns})
    for n in spans:
        rows = add_ema(rows, "close", n, w, f"_ema{n}", seen)
    signals = [F.struct(F.lit(s).alias("s"), F.lit(e).alias("e"), F.lit(r).alias("r"),
                        trade_signal(F.col(f"_sma{s}"), F.col(f"_ema{e}"), F.col(f"_rsi{r}")).alias("signal"))
               for s in sma_ns for e in spans for r in rsi_ns]
    return last_per_time(rows.filter(~F.col(HALO))).select(SYMBOL, TIME, "close", F.array(*signals).alias("signals"))


def archive_plus_live_signals(archive: DataFrame, messages: DataFrame,
                              chunk_rows: int | None = None, stage_path: str | None = None) -> DataFrame:
    """Signals over each symbol's archive rows followed by its message candles.

    Within a minute, archive rows come before message rows, then arrival
    order. One row per (symbol, minute) over both sources: the last row of
    that minute in series order, tagged with its source.
    """
    both = archive_then_live(archive, messages, stage_path)
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    ind = with_signal(indicators_by_symbol(both, SYMBOL, TIME, BOTH_ORDER, copies_share=BOTH_ORDER, **kw))
    out = last_per_time(ind).withColumn(
        "source", F.when(F.col("_src") == 0, F.lit("archive")).otherwise(F.lit("message")))
    return out.select(*SIGNAL_COLUMNS, "source")


def candle_candidates(archive: DataFrame, messages: DataFrame, backfill: DataFrame) -> DataFrame:
    """Candles of all three sources with their ``source``, its ``rank``, and the ``reasons`` against them.

    ``backfill`` is the candle table of the logged responses; its ``seq`` is the epoch second.
    """
    sources = [archive.select(SYMBOL, TIME, SEQ, *OHLCV, F.lit("archive").alias("source"), F.lit(3).alias("rank")),
               parse_candles(messages, dedup=False).select(SYMBOL, TIME, SEQ, *OHLCV, F.lit("message").alias("source"),
                                                           F.lit(2).alias("rank")),
               backfill.select(SYMBOL, TIME, F.col("epoch_s").alias(SEQ), *OHLCV, F.lit("api").alias("source"),
                               F.lit(1).alias("rank"))]
    missing = F.coalesce(F.col(SYMBOL), F.lit("")).eqNullSafe("") | F.col(TIME).isNull()
    rules = F.array_compact(F.array(*rule_reasons(missing, *[F.col(c) for c in OHLCV])))
    return sources[0].unionByName(sources[1]).unionByName(sources[2]).withColumn("reasons", rules)


def rebuilt_history(candidates: DataFrame) -> DataFrame:
    """The best valid candle of each symbol and minute: from the archive, else a message, else a response.

    Of one source, the latest counts. The choice is merged map-side before the shuffle.
    """
    best = F.max(F.struct("rank", SEQ, *OHLCV, "source")).alias("best")
    return candidates.filter(F.size("reasons") == 0).groupBy(SYMBOL, TIME).agg(best).select(SYMBOL, TIME, "best.*")


def new_rows(signals: DataFrame, emitted_keys: DataFrame) -> DataFrame:
    """Signal rows whose (symbol, minute) is not among the emitted keys (exact match)."""
    keys = emitted_keys.select(SYMBOL, TIME)
    return signals.join(keys, [SYMBOL, TIME], "left_anti")
