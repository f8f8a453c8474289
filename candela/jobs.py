"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables as
Parquet (``candle_messages``, ``minute_candles``, ``history_responses``,
``emitted_keys``, ``markets``) and returns its result as a DataFrame. Jobs
that write tables, topics or streams put them in a fresh folder below the
cluster's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.indicators import (IndicatorNames, add_ema, chunked_series, full_frame_mean, gain_of,
                                          indicators_by_symbol, loss_of, plan_chunks, price_delta,
                                          relative_strength, rsi_of)
from candela.operators.series import HALO, NN_BEFORE, series_window
from candela.plans import batch, ingest, quality, reports
from candela.plans.batch import MESSAGE_ORDER
from candela.schemas import OHLCV, SEQ, SIGNAL_COLUMNS, SYMBOL, TIME
from candela.session import apply_runtime_conf, checkpointed, read_written, shared_dir, staged
from candela.sinks import jdbc, table, topic
from candela.sources.archive import archive_candles
from candela.sources.messages import PARSE_CANDLES_SQL, message_candles, parse_candles

SIGNAL_TOPIC = "signals_topic"

# Reference SQL (DuckDB dialect) for the archive indicator queries.
INDICATORS_BY_SYMBOL_SQL = f"""
SELECT stock_symbol, local_time, seq, open, high, low, close, volume, SMA_5, EMA_10, delta, gain, loss,
       avg_gain_10, avg_loss_10, rs, RSI_10
FROM ({batch.ARCHIVE_SIGNALS_SQL})
"""
TRADE_SIGNAL_SQL = f"SELECT stock_symbol, local_time, seq, SMA_5, EMA_10, RSI_10, signal FROM ({batch.ARCHIVE_SIGNALS_SQL})"
EMA_SQL = f"SELECT stock_symbol, local_time, seq, close, EMA_10 AS ema FROM ({batch.ARCHIVE_SIGNALS_SQL})"
INDICATOR_PARAMETER_GRID_SQL = "\nUNION ALL\n".join(
    f"""SELECT stock_symbol, local_time, seq, {n} AS n, SMA_5 AS sma, EMA_10 AS ema, RSI_10 AS rsi
FROM (WITH arch AS ({batch.ARCHIVE_CANDLES_SQL}) SELECT * FROM ({batch.indicator_sql("arch", "seq", n, n, n)}))"""
    for n in (5, 10, 20))
EMA_BOUNDED_LOOKBACK_SQL = f"""
WITH typed AS ({PARSE_CANDLES_SQL}),
candles AS (SELECT * FROM typed WHERE stock_symbol IS NOT NULL AND stock_symbol <> '' AND local_time IS NOT NULL),
ind AS ({batch.indicator_sql("candles", 'seq, topic, "partition"')})
SELECT stock_symbol, local_time, seq, EMA_10 AS ema_10 FROM ind
"""

# Reference SQL (DuckDB dialect) for the signal table and its exports.
SIGNAL_TABLE_WRITE_SQL = f"""
SELECT *, CASE WHEN stock_symbol = '' THEN 'default_topic' ELSE lower(stock_symbol) || '_topic' END AS topic,
       CAST(local_time AS DATE) AS day
FROM ({batch.BATCH_SIGNALS_SQL})
"""
SIGNALS_FOR_DAY_SQL = f"""
SELECT * FROM ({SIGNAL_TABLE_WRITE_SQL}) WHERE day = (SELECT min(CAST(local_time AS DATE)) FROM ({batch.BATCH_SIGNALS_SQL}))
"""
SIGNAL_JDBC_EXPORT_SQL = f"""
SELECT stock_symbol, local_time, open, high, low, close, volume, SMA_5, EMA_10, delta, gain, loss, avg_gain_10,
       avg_loss_10, rs, RSI_10, signal
FROM ({batch.BATCH_SIGNALS_SQL})
"""

# Reference SQL (DuckDB dialect) for sma with n = 5 over the cleaned archive.
SMA_SQL = """
WITH c AS (SELECT stock_symbol, local_time, seq, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
           FROM (SELECT DISTINCT ON (seq) * FROM minute_candles)
           WHERE stock_symbol IS NOT NULL AND local_time IS NOT NULL)
SELECT stock_symbol, local_time, seq, close,
       CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS sma
FROM c
WINDOW w AS (PARTITION BY stock_symbol ORDER BY local_time, seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB dialect) for rsi with n = 10 over the cleaned archive.
RSI_SQL = """
WITH c AS (SELECT stock_symbol, local_time, seq, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
           FROM (SELECT DISTINCT ON (seq) * FROM minute_candles)
           WHERE stock_symbol IS NOT NULL AND local_time IS NOT NULL),
d AS (SELECT *, close - lag(close) OVER (PARTITION BY stock_symbol ORDER BY local_time, seq) AS delta FROM c),
g AS (SELECT *, CASE WHEN delta > 0 THEN delta WHEN delta IS NOT NULL THEN 0.0 END AS gain,
                CASE WHEN delta < 0 THEN -delta WHEN delta IS NOT NULL THEN 0.0 END AS loss FROM d),
a AS (SELECT *, CASE WHEN count(gain) OVER w = 10 THEN avg(gain) OVER w END AS avg_gain,
                CASE WHEN count(loss) OVER w = 10 THEN avg(loss) OVER w END AS avg_loss
      FROM g WINDOW w AS (PARTITION BY stock_symbol ORDER BY local_time, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT stock_symbol, local_time, seq, avg_gain, avg_loss,
       CASE WHEN avg_loss <> 0 THEN avg_gain / avg_loss END AS rs,
       100 - 100 / (1 + CASE WHEN avg_loss <> 0 THEN avg_gain / avg_loss END) AS rsi
FROM a
"""

# Reference SQL (DuckDB dialect) for five_minute_candles with width 5.
FIVE_MINUTE_SQL = """
WITH c AS (SELECT stock_symbol, local_time, seq,
                  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
                  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
                  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
                  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
           FROM (SELECT DISTINCT ON (seq) * FROM minute_candles)
           WHERE stock_symbol IS NOT NULL AND local_time IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol, local_time ORDER BY seq DESC) rn FROM c)
      WHERE rn = 1),
b AS (SELECT *, date_trunc('day', local_time)
                + to_minutes(((hour(local_time) * 60 + minute(local_time)) // 5) * 5) AS bucket FROM l)
SELECT stock_symbol, bucket,
       arg_min(open, local_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, local_time) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume,
       count(*) AS n_minutes
FROM b GROUP BY stock_symbol, bucket
"""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables; sets what the jobs expect of the session."""
    apply_runtime_conf(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/candela/{job}/{uuid.uuid4().hex}"


def _messages(spark, d):
    return read_table(spark, d, "candle_messages")


def _archive(spark, d):
    return read_table(spark, d, "minute_candles")


def _responses(spark, d):
    return ingest.parse_responses(read_table(spark, d, "history_responses"))


# --- candles and indicators over the archive --------------------------------------------------

def _archive_indicators(spark, d) -> DataFrame:
    return batch.archive_signal_rows(_archive(spark, d))


def indicators_by_symbol_job(spark: SparkSession, d: str) -> DataFrame:
    """Every cleaned archive row with its nine indicators."""
    return _archive_indicators(spark, d).select(*(SIGNAL_COLUMNS[:-1]))


def trade_signal_job(spark: SparkSession, d: str) -> DataFrame:
    return _archive_indicators(spark, d).select(SYMBOL, TIME, SEQ, "SMA_5", "EMA_10", "RSI_10", "signal")


def _archive_series(spark, d, sma_ns, spans, rsi_ns):
    size, halo = plan_chunks(sma_ns, spans, rsi_ns)
    candles = archive_candles(_archive(spark, d), dedup=False)
    return chunked_series(candles, SYMBOL, TIME, [SEQ], "close", halo, size, copies_share=[SEQ])


def sma_job(spark: SparkSession, d: str, n: int = 5) -> DataFrame:
    s = _archive_series(spark, d, [n], [], [])
    out = s.withColumn("sma", full_frame_mean(F.col("close"), n, series_window(SYMBOL)))
    return out.filter(~F.col(HALO)).select(SYMBOL, TIME, SEQ, "close", "sma")


def ema_job(spark: SparkSession, d: str, span: int = 10) -> DataFrame:
    s = _archive_series(spark, d, [], [span], [])
    seen = F.col(NN_BEFORE) + F.when(F.col("close").isNotNull(), 1).otherwise(0)
    out = add_ema(s, "close", span, series_window(SYMBOL), "ema", seen)
    return out.filter(~F.col(HALO)).select(SYMBOL, TIME, SEQ, "close", "ema")


def rsi_job(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    candles = archive_candles(_archive(spark, d), dedup=False)
    names = IndicatorNames(avg_gain="avg_gain", avg_loss="avg_loss", rsi="rsi")
    out = indicators_by_symbol(candles, SYMBOL, TIME, [SEQ], rsi_n=n, copies_share=[SEQ], names=names)
    return out.select(SYMBOL, TIME, SEQ, "avg_gain", "avg_loss", "rs", "rsi")


def indicator_parameter_grid(spark: SparkSession, d: str, ns: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """SMA, EMA and RSI for several window lengths, computed in one chunked pass."""
    ns = list(ns)
    s = _archive_series(spark, d, ns, ns, ns)
    w = series_window(SYMBOL)
    seen = F.col(NN_BEFORE) + F.when(F.col("close").isNotNull(), 1).otherwise(0)
    s = s.withColumn("_delta", price_delta(F.col("close"), w))
    s = s.withColumns({"_gain": gain_of(F.col("_delta")), "_loss": loss_of(F.col("_delta"))})
    for n in ns:
        s = s.withColumns({f"_sma{n}": full_frame_mean(F.col("close"), n, w),
                           f"_ag{n}": full_frame_mean(F.col("_gain"), n, w),
                           f"_al{n}": full_frame_mean(F.col("_loss"), n, w)})
        s = s.withColumn(f"_rsi{n}", rsi_of(relative_strength(F.col(f"_ag{n}"), F.col(f"_al{n}"))))
        s = add_ema(s, "close", n, w, f"_ema{n}", seen)
    s = s.filter(~F.col(HALO))
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"_sma{n}").alias("sma"),
                               F.col(f"_ema{n}").alias("ema"), F.col(f"_rsi{n}").alias("rsi")) for n in ns])
    return s.select(SYMBOL, TIME, SEQ, F.inline(per_n))


def latest_per_key_job(spark: SparkSession, d: str) -> DataFrame:
    return quality.latest_per_key(_archive(spark, d))


def validate_candles_job(spark: SparkSession, d: str) -> DataFrame:
    return quality.validate_candles(_archive(spark, d))


def five_minute_candles(spark: SparkSession, d: str, width: int = 5) -> DataFrame:
    return quality.resample_candles(_archive(spark, d), width)


# --- message candles ---------------------------------------------------------------------------

def parse_candles_job(spark: SparkSession, d: str) -> DataFrame:
    return parse_candles(_messages(spark, d))


def record_replay_dedup(spark: SparkSession, d: str) -> DataFrame:
    return _messages(spark, d).dropDuplicates(["topic", "partition", "offset"])


def batch_signals(spark: SparkSession, d: str) -> DataFrame:
    """One signal row per symbol and minute (parsed candles staged in the shared folder)."""
    return batch.batch_signals(_messages(spark, d), stage_path=run_dir(spark, "candles") + "/candles")


def batch_signal_job(spark: SparkSession, d: str) -> DataFrame:
    """The whole batch run: signals written to the day-partitioned table, read back."""
    path = run_dir(spark, "batch_signal_job") + "/signals"
    table.write_signal_table(batch_signals(spark, d), path)
    return table.read_signal_table(spark, path).select(*SIGNAL_COLUMNS)


def dedup_first_signals(spark: SparkSession, d: str) -> DataFrame:
    return batch.dedup_first_signals(_messages(spark, d), stage_path=run_dir(spark, "candles") + "/candles")


def archive_plus_live_signals(spark: SparkSession, d: str) -> DataFrame:
    return batch.archive_plus_live_signals(_archive(spark, d), _messages(spark, d),
                                           stage_path=run_dir(spark, "candles") + "/candles")


def ema_bounded_lookback(spark: SparkSession, d: str) -> DataFrame:
    """EMA(10) of every message candle, from at most the last 200 rows of its series."""
    candles = batch.stage(message_candles(_messages(spark, d)), run_dir(spark, "candles") + "/candles")
    out = indicators_by_symbol(candles, SYMBOL, TIME, MESSAGE_ORDER, copies_share=MESSAGE_ORDER)
    return out.select(SYMBOL, TIME, SEQ, F.col("EMA_10").alias("ema_10"))


def incremental_signal_run(spark: SparkSession, d: str) -> DataFrame:
    """Append rows not emitted before to the signal table and record their keys."""
    root = run_dir(spark, "incremental_signal_run")
    keys_path, table_path = root + "/emitted_keys", root + "/signals"
    read_table(spark, d, "emitted_keys").write.parquet(keys_path)
    return run_incremental(spark, batch_signals(spark, d), keys_path, table_path)


def run_incremental(spark: SparkSession, signals: DataFrame, keys_path: str, table_path: str) -> DataFrame:
    """One incremental run against an emitted-key table; returns the appended rows.

    The new rows are staged once (a checkpoint in the shared folder), so the
    table append and the key append see the same rows. Rows whose keys are
    missing, because a run stopped between its two appends, count as emitted,
    and their keys are added now.
    """
    keys = spark.read.parquet(keys_path).select(SYMBOL, TIME)
    unrecorded = checkpointed(batch.new_rows(table.read_signal_table(spark, table_path).select(SYMBOL, TIME), keys))
    fresh = checkpointed(batch.new_rows(signals, keys.unionByName(unrecorded)))
    table.append_rows(table.table_rows(fresh), table_path)
    sent_at = F.current_timestamp()
    (fresh.select(SYMBOL, TIME).unionByName(unrecorded).select(SYMBOL, TIME, F.lit(-1).cast("long").alias("batch_id"), sent_at.alias("sent_at"))
     .write.mode("append").parquet(keys_path))
    return fresh


# --- reports over signal rows ------------------------------------------------------------------

def symbol_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.symbol_summary(batch_signals(spark, d))


def hourly_symbol_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.hourly_symbol_summary(batch_signals(spark, d))


def rsi_extremes_by_day(spark: SparkSession, d: str) -> DataFrame:
    return reports.rsi_extremes_by_day(batch_signals(spark, d))


def signal_alerts(spark: SparkSession, d: str) -> DataFrame:
    return reports.signal_alerts(batch_signals(spark, d))


def signal_change_alerts(spark: SparkSession, d: str) -> DataFrame:
    return reports.signal_change_alerts(batch_signals(spark, d))


def signal_counts_by_day(spark: SparkSession, d: str) -> DataFrame:
    return reports.signal_counts_by_day(batch_signals(spark, d))


def signal_duration_runs(spark: SparkSession, d: str) -> DataFrame:
    return reports.signal_duration_runs(batch_signals(spark, d))


def signal_forward_returns(spark: SparkSession, d: str, h: int = 5) -> DataFrame:
    return reports.signal_forward_returns(batch_signals(spark, d), h)


def market_breadth_by_minute(spark: SparkSession, d: str) -> DataFrame:
    return reports.market_breadth_by_minute(batch_signals(spark, d))


def top_movers_by_day(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return reports.top_movers_by_day(symbol_summary(spark, d), k)


def symbol_volume_share(spark: SparkSession, d: str) -> DataFrame:
    return reports.symbol_volume_share(batch_signals(spark, d))


def strategy_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Positions traded by the signals over archive and messages."""
    return reports.strategy_backtest(archive_plus_live_signals(spark, d))


def portfolio_backtest(spark: SparkSession, d: str) -> DataFrame:
    """The value of each quote asset's markets at every minute, traded by the signals and just held."""
    return reports.portfolio_values(archive_plus_live_signals(spark, d), read_table(spark, d, "markets"))


def _signals_by_lengths(spark: SparkSession, d: str, sma_ns: tuple[int, ...], spans: tuple[int, ...], rsi_ns: tuple[int, ...]) -> DataFrame:
    candles = batch.archive_then_live(_archive(spark, d), _messages(spark, d), run_dir(spark, "candles") + "/candles")
    rows = batch.signals_by_lengths(candles, batch.BOTH_ORDER, list(sma_ns), list(spans), list(rsi_ns))
    return staged(rows, "signals_by_lengths")


def strategy_parameter_search(spark: SparkSession, d: str, sma_ns: tuple[int, ...] = (5, 10, 20),
                              spans: tuple[int, ...] = (10, 20, 50), rsi_ns: tuple[int, ...] = (10, 14, 20)) -> DataFrame:
    """The indicator lengths whose signals would have earned most, per symbol."""
    return reports.strategy_growth(_signals_by_lengths(spark, d, sma_ns, spans, rsi_ns))


def walk_forward_test(spark: SparkSession, d: str, sma_ns: tuple[int, ...] = (5, 10, 20),
                      spans: tuple[int, ...] = (10, 20, 50), rsi_ns: tuple[int, ...] = (10, 14, 20)) -> DataFrame:
    """What indicator lengths chosen from past days would have earned on each next day, per symbol."""
    return reports.walk_forward(_signals_by_lengths(spark, d, sma_ns, spans, rsi_ns))


def full_history_rebuild(spark: SparkSession, d: str) -> DataFrame:
    """The signal table from every source, with one valid candle per symbol and minute.

    Rejected candidates are kept beside the table, with their source and reasons.
    """
    root = run_dir(spark, "full_history_rebuild")
    return rebuild_history(_archive(spark, d), _messages(spark, d), ingest.backfill_candles(_responses(spark, d)),
                           root + "/signals", root + "/rejected")


def rebuild_history(archive: DataFrame, messages: DataFrame, backfill: DataFrame, table_path: str,
                    rejected_path: str) -> DataFrame:
    """Replace the signal table at ``table_path`` by signals over the best candles of all sources."""
    candidates = staged(batch.candle_candidates(archive, messages, backfill), "candidates")
    candidates.filter(F.size("reasons") > 0).drop("rank").write.mode("overwrite").parquet(rejected_path)
    kept = staged(batch.rebuilt_history(candidates), "kept_candles")
    rows = batch.with_signal(indicators_by_symbol(kept, SYMBOL, TIME, [SEQ]))
    rows = rows.select(*[c for c in SIGNAL_COLUMNS if c != SEQ], "source", F.to_date(TIME).alias("day"))
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table_path)
    return read_written(archive.sparkSession, table_path, rows.schema)


def send_delay_by_hour(spark: SparkSession, d: str) -> DataFrame:
    """How many symbol-minutes were sent in each hour, and their delay since the broker had them."""
    candles = parse_candles(_messages(spark, d), dedup=False, carry=("timestamp",))
    return reports.send_delay_by_hour(read_table(spark, d, "emitted_keys"), candles)


def latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_snapshot(batch_signals(spark, d))


def symbol_listing_coverage(spark: SparkSession, d: str) -> DataFrame:
    return reports.symbol_listing_coverage(read_table(spark, d, "markets"), batch_signals(spark, d))


def emitted_key_audit(spark: SparkSession, d: str) -> DataFrame:
    return reports.emitted_key_audit(read_table(spark, d, "emitted_keys"), batch_signals(spark, d))


# --- data quality over messages ----------------------------------------------------------------

def gap_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.gap_report(message_candles(_messages(spark, d)))


def revision_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.revision_report(quality.distinct_candles(_messages(spark, d)))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    candles = message_candles(_messages(spark, d)).select("topic", "partition", SYMBOL, SEQ, TIME)
    return quality.late_arrivals(staged(candles, "arrivals"))


def wall_clock_collision_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.wall_clock_collisions(message_candles(_messages(spark, d)))


def symbol_variant_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.symbol_variants(parse_candles(_messages(spark, d)), read_table(spark, d, "markets"))


def topic_name_job(spark: SparkSession, d: str) -> DataFrame:
    return quality.topic_routes(parse_candles(_messages(spark, d), dedup=False))


def message_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Classify every record; invalid ones go to a quarantine table with raw value and reasons, valid candles to a table of theirs."""
    classified = staged(quality.classify_messages(_messages(spark, d)), "classified_messages")
    root = run_dir(spark, "message_quarantine")
    classified.filter(~F.col("valid")).select("topic", "partition", "offset", "key", "value", "timestamp",
                                              "reasons").write.parquet(root + "/quarantine")
    classified.filter("valid").select("topic", "partition", F.col("offset").alias(SEQ), SYMBOL, TIME, *OHLCV).write.parquet(root + "/candles")
    return quality.message_quarantine(classified)


# --- history API -------------------------------------------------------------------------------

def response_status(spark: SparkSession, d: str) -> DataFrame:
    return ingest.response_status(_responses(spark, d))


def response_outcome_summary(spark: SparkSession, d: str) -> DataFrame:
    return ingest.outcome_summary(_responses(spark, d))


def ingest_history_job(spark: SparkSession, d: str) -> DataFrame:
    """Newest candle per usable response, published to its symbol's topic; rejects kept queryable."""
    parsed = checkpointed(_responses(spark, d))
    root = run_dir(spark, "ingest_history_job")
    ingest.response_status(parsed).filter(F.col("outcome") != ingest.OK).write.parquet(root + "/rejects")
    candles = ingest.newest_candles(parsed)
    topic.TopicSink(path=root + "/topics").publish(topic.candle_messages(candles))
    return candles


def backfill_candles(spark: SparkSession, d: str) -> DataFrame:
    """Every candle in the logged responses, written as a typed candle table."""
    path = run_dir(spark, "backfill_candles") + "/candles"
    ingest.backfill_candles(_responses(spark, d)).write.parquet(path)
    return spark.read.parquet(path)


def candle_response_reconcile(spark: SparkSession, d: str) -> DataFrame:
    return ingest.reconcile_closes(ingest.backfill_candles(_responses(spark, d)), batch_signals(spark, d))


def epoch_to_local(spark: SparkSession, d: str, zone: str = ingest.DEFAULT_ZONE) -> DataFrame:
    return ingest.response_local_times(read_table(spark, d, "history_responses"), zone)


def lookback_requests(spark: SparkSession, d: str, now: int | None = None, lookback: int = 120) -> DataFrame:
    markets = read_table(spark, d, "markets")
    if now is None:
        now = int(dt.datetime.now(dt.timezone.utc).timestamp())
    return ingest.lookback_requests(markets, now, lookback)


def gap_refetch_plan(spark: SparkSession, d: str, slice_s: int = 3600) -> DataFrame:
    """History requests for the minutes that neither messages nor logged responses have."""
    known = (message_candles(_messages(spark, d)).select(SYMBOL, TIME)
             .unionByName(backfill_candles(spark, d).select(SYMBOL, TIME)))
    return ingest.gap_requests(quality.gap_report(known), read_table(spark, d, "markets"), slice_s)


def backfill_requests(spark: SparkSession, d: str, start: int | None = None, end: int | None = None,
                      slice_s: int = 3600) -> DataFrame:
    """Slices covering a range for every active market (default: the last 24 hours)."""
    markets = read_table(spark, d, "markets")
    if end is None:
        end = int(dt.datetime.now(dt.timezone.utc).timestamp())
    if start is None:
        start = end - 86400
    return ingest.backfill_requests(markets, start, end, slice_s)


# --- sinks -------------------------------------------------------------------------------------

def signal_table_write(spark: SparkSession, d: str) -> DataFrame:
    """Write the signal table twice (the second write must change nothing) and read it back."""
    path = run_dir(spark, "signal_table_write") + "/signals"
    signals = checkpointed(batch_signals(spark, d))
    table.write_signal_table(signals, path)
    table.write_signal_table(signals, path)
    return table.read_signal_table(spark, path)


def signals_for_day(spark: SparkSession, d: str, day: str | None = None) -> DataFrame:
    """One day's rows of the signal table (default: the first day with signals)."""
    path = run_dir(spark, "signals_for_day") + "/signals"
    signals = batch_signals(spark, d)
    table.write_signal_table(signals, path)
    if day is None:
        first = table.read_signal_table(spark, path).agg(F.min("day")).first()[0]
        day = first.isoformat() if first else "1970-01-01"
    return table.read_signal_table(spark, path, day)


def signal_topic_export(spark: SparkSession, d: str) -> DataFrame:
    """Publish every signal row as JSON to one topic; return what was published."""
    root = run_dir(spark, "signal_topic_export")
    msgs = checkpointed(topic.signal_messages(batch_signals(spark, d), SIGNAL_TOPIC))
    topic.TopicSink(path=root + "/topics").publish(msgs)
    return msgs.select(SYMBOL, TIME, F.col("value").cast("string").alias("value"))


def signal_jdbc_export(spark: SparkSession, d: str, url: str | None = None,
                       table_name: str = "stock_signals") -> DataFrame:
    """Append signal rows over JDBC in one transaction; read the table back.

    Without a URL, an in-memory Derby database private to this process is used.
    """
    url = url or f"jdbc:derby:memory:candela_{uuid.uuid4().hex[:10]};create=true"
    rows = table.table_rows(batch_signals(spark, d)).select(
        *[c for c in SIGNAL_COLUMNS if c != SEQ])
    jdbc.append_atomic(rows, url, table_name)
    return jdbc.read_table(spark, url, table_name, split_on=TIME)



def history_source(spark: SparkSession, d: str, slice_s: int = 3600) -> DataFrame:
    """The candle history of every active market, by requests of ``slice_s`` seconds over the logged span.

    The requests are answered from the logged responses, so nothing is fetched twice;
    :func:`candela.sources.history_api.fetch_history` sends the same plan to the exchange.
    """
    span = read_table(spark, d, "history_responses").agg(F.min("from_ts"), F.max("to_ts")).first()
    first = span[0] or 0
    plan = ingest.backfill_requests(read_table(spark, d, "markets"), first, max(span[1] or 0, first + 1), slice_s)
    return ingest.answered(plan, ingest.backfill_candles(_responses(spark, d)), slice_s)
