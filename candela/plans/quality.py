"""Data-quality reports and checks over candle messages and the candle archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.routing import topic_name
from candela.functions.timefmt import DEFAULT_ZONE, is_repeated_wall_clock
from candela.schemas import OHLCV, SEQ, SYMBOL, TIME
from candela.sources.archive import archive_candles
from candela.sources.messages import (RECORD_ID, parse_candles, parsed_payload,
                                      payload_fields, payload_is_object, usable_candles, one_row)

# Reference SQL (DuckDB dialect) for latest_per_key: the greatest-seq archive row per key.
LATEST_PER_KEY_SQL = """
SELECT stock_symbol, local_time, open, high, low, close, volume, seq
FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol, local_time ORDER BY seq DESC) AS rn
      FROM minute_candles WHERE stock_symbol IS NOT NULL AND local_time IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL (DuckDB dialect) for validate_candles' pass/fail verdict per seq.
VALIDATE_CANDLES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM minute_candles),
f AS (SELECT *, (open IS NOT NULL AND isfinite(open)) AND (high IS NOT NULL AND isfinite(high))
                AND (low IS NOT NULL AND isfinite(low)) AND (close IS NOT NULL AND isfinite(close)) AS fin
      FROM c)
SELECT seq, stock_symbol, local_time,
       NOT (stock_symbol IS NULL OR local_time IS NULL
            OR coalesce(NOT (open > 0 AND isfinite(open)), true) OR coalesce(NOT (high > 0 AND isfinite(high)), true)
            OR coalesce(NOT (low > 0 AND isfinite(low)), true) OR coalesce(NOT (close > 0 AND isfinite(close)), true)
            OR (fin AND (low > least(open, close) OR high < greatest(open, close)))
            OR volume IS NULL OR isnan(volume) OR volume < 0) AS valid
FROM f
"""

# Reference SQL (DuckDB dialect) for the message-based reports; each reads the
# parsed candles as a view named ``parsed`` (see :func:`over_parsed`).
_USABLE = "SELECT * FROM parsed WHERE stock_symbol IS NOT NULL AND stock_symbol <> '' AND local_time IS NOT NULL"
REVISION_REPORT_SQL = f"""
SELECT stock_symbol, local_time, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(close, seq) AS first_close, arg_max_null(close, seq) AS last_close
FROM ({_USABLE}) GROUP BY stock_symbol, local_time HAVING count(*) > 1
"""
GAP_REPORT_SQL = f"""
SELECT stock_symbol, local_time AS gap_start, gap_end, datediff('minute', local_time, gap_end) - 1 AS missing_minutes
FROM (SELECT stock_symbol, local_time, lead(local_time) OVER (PARTITION BY stock_symbol ORDER BY local_time) AS gap_end
      FROM (SELECT DISTINCT stock_symbol, local_time FROM ({_USABLE})))
WHERE gap_end > local_time + INTERVAL 1 MINUTE
"""
LATE_ARRIVAL_REPORT_SQL = f"""
SELECT stock_symbol, seq, local_time, max_seen, datediff('minute', local_time, max_seen) AS lateness_minutes
FROM (SELECT *, max(local_time) OVER (PARTITION BY stock_symbol ORDER BY seq
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM ({_USABLE}))
WHERE local_time < max_seen
"""
TOPIC_NAME_SQL = """
SELECT stock_symbol, CASE WHEN stock_symbol IS NULL OR stock_symbol = '' THEN 'default_topic'
                          ELSE lower(stock_symbol) || '_topic' END AS topic
FROM (SELECT DISTINCT stock_symbol FROM parsed)
"""
SYMBOL_VARIANT_REPORT_SQL = r"""
WITH unknown AS (
  SELECT stock_symbol, count(*) AS n_rows FROM parsed
  WHERE stock_symbol IS NOT NULL AND stock_symbol <> '' AND stock_symbol NOT IN (SELECT symbol FROM markets)
  GROUP BY stock_symbol),
norm AS (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS k, min(symbol) AS matched_symbol
         FROM markets GROUP BY 1)
SELECT stock_symbol, n_rows, matched_symbol
FROM unknown LEFT JOIN norm ON upper(regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g')) = norm.k
"""


WALL_CLOCK_COLLISION_REPORT_SQL = f"""
WITH usable AS ({_USABLE}),
instants AS (
  SELECT unnest(generate_series(CAST(min(local_time) AS TIMESTAMPTZ) - INTERVAL 2 DAY,
                                CAST(max(local_time) AS TIMESTAMPTZ) + INTERVAL 2 DAY, INTERVAL 1 MINUTE)) AS u
  FROM usable),
repeated AS (
  SELECT CAST(timezone('Asia/Tehran', u) AS TIMESTAMP) AS wall FROM instants GROUP BY 1 HAVING count(*) > 1)
SELECT stock_symbol, local_time, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM usable WHERE date_trunc('minute', local_time) IN (SELECT wall FROM repeated)
GROUP BY stock_symbol, local_time
"""


def reasons_sql(key_missing: str) -> str:
    fin = " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in ("open", "high", "low", "close"))
    bad_price = " OR ".join(f"NOT coalesce({c} > 0 AND isfinite({c}), false)" for c in ("open", "high", "low", "close"))
    return f"""list_filter([
      CASE WHEN {key_missing} THEN 'missing_key' END,
      CASE WHEN {bad_price} THEN 'bad_price' END,
      CASE WHEN ({fin}) AND (low > least(open, close) OR high < greatest(open, close)) THEN 'bad_range' END,
      CASE WHEN volume IS NULL OR isnan(volume) OR volume < 0 THEN 'bad_volume' END], lambda x: x IS NOT NULL)"""


VALIDATE_CANDLES_FULL_SQL = f"""
SELECT seq, stock_symbol, local_time, len(reasons) = 0 AS valid, reasons
FROM (SELECT *, {reasons_sql("stock_symbol IS NULL OR local_time IS NULL")} AS reasons
      FROM (SELECT DISTINCT ON (seq) * FROM minute_candles))
"""

# The message text with NaN / Infinity tokens read as null (twice: the pattern
# consumes the separator a neighbouring token needs).
_CLEAN_VALUE_SQL = r"""regexp_replace(regexp_replace(decode(value),
          '([\[:,]\s*)(?:[-+]?Infinity|[-+]?NaN)(\s*[,\]}])', '\1null\2', 'g'),
          '([\[:,]\s*)(?:[-+]?Infinity|[-+]?NaN)(\s*[,\]}])', '\1null\2', 'g')"""

# Over ``parsed`` (the parsed candles, one per record) and ``records`` (validity).
MESSAGE_QUARANTINE_SQL = f"""
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END AS is_object
  FROM (SELECT *, {_CLEAN_VALUE_SQL} AS b FROM candle_messages)),
checked AS (
  SELECT r.topic, r."partition", r."offset",
         CASE WHEN NOT r.is_object THEN ['unparseable']
              ELSE {reasons_sql("p.stock_symbol IS NULL OR p.stock_symbol = '' OR p.local_time IS NULL")} END
           AS reasons
  FROM records r JOIN parsed p ON p.topic = r.topic AND p."partition" = r."partition" AND p.seq = r."offset")
SELECT topic, "partition", "offset", len(reasons) = 0 AS valid, reasons FROM checked
"""

LAND_CANDLE_MESSAGES_SQL = f"""
SELECT topic, "partition", seq, stock_symbol, local_time, open, high, low, close, volume,
       CAST(local_time AS DATE) AS day
FROM ({_USABLE})
"""


def over_parsed(parsed_sql: str, report_sql: str) -> str:
    """A report's SQL with the parsed candles given by ``parsed_sql`` as ``parsed``."""
    body = report_sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH parsed AS ({parsed_sql}), {body[5:]}"
    return f"WITH parsed AS ({parsed_sql}) {body}"


# Bucket width (in seq units) for the two-level running maximum of late_arrivals.
SEQ_BUCKET = 1 << 16


def distinct_candles(messages: DataFrame) -> DataFrame:
    """Usable candles, one per distinct record."""
    return usable_candles(parse_candles(messages, dedup=True))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rule_reasons(key_missing: Column, open_: Column, high: Column, low: Column, close: Column,
                 volume: Column) -> list[Column]:
    """Reasons a candle breaks the basic price rules, in a fixed order.

    * ``missing_key``: no symbol or time;
    * ``bad_price``: a price that is missing, NaN, infinite or not above 0;
    * ``bad_range``: all prices finite, and low above min(open, close) or high
      below max(open, close);
    * ``bad_volume``: volume missing, NaN or negative.
    """
    prices = [open_, high, low, close]
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | ~_finite(p) | (p <= 0)
    all_finite = _finite(open_) & _finite(high) & _finite(low) & _finite(close)
    bad_range = all_finite & ((low > F.least(open_, close)) | (high < F.greatest(open_, close)))
    bad_volume = volume.isNull() | F.isnan(volume) | (volume < 0)
    return [F.when(key_missing, F.lit("missing_key")),
            F.when(bad_price, F.lit("bad_price")),
            F.when(bad_range, F.lit("bad_range")),
            F.when(bad_volume, F.lit("bad_volume"))]


def validate_candles(archive: DataFrame) -> DataFrame:
    """One row per distinct archive seq with the rules it breaks."""
    rows = archive.dropDuplicates([SEQ])
    missing = F.col(SYMBOL).isNull() | F.col(TIME).isNull()
    reasons = F.array_compact(F.array(*rule_reasons(missing, *[F.col(c) for c in OHLCV])))
    return rows.select(SEQ, SYMBOL, TIME, (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every distinct record with its parsed fields, validity and reasons.

    ``unparseable`` alone when the value is NULL, not valid JSON or not a JSON
    object; otherwise the price rules over the parsed fields, with an empty
    symbol counted as missing. Only invalid records keep their raw key and value, so
    that the payloads of the others aren't shuffled.
    """
    rows = messages.withColumn("_payload", parsed_payload(F.col("value")))
    parsed = rows.select(*RECORD_ID, "key", "value", "timestamp",
                         (F.col("_payload").isNotNull() | payload_is_object(F.col("value"))).alias("_obj"),
                         one_row(payload_fields(F.col("_payload"), F.col("value"))))
    sym = F.col(SYMBOL)
    missing = sym.isNull() | (sym == "") | F.col(TIME).isNull()
    rules = F.array_compact(F.array(*rule_reasons(missing, *[F.col(c) for c in OHLCV])))
    reasons = F.when(~F.col("_obj"), F.array(F.lit("unparseable"))).otherwise(rules)
    classified = parsed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).drop("_obj")
    raw = {c: F.when(~F.col("valid"), F.col(c)) for c in ("key", "value")}
    return classified.withColumns(raw).dropDuplicates(RECORD_ID)


def message_quarantine(classified: DataFrame) -> DataFrame:
    return classified.select(*RECORD_ID, "valid", "reasons")


def gap_report(candles: DataFrame) -> DataFrame:
    """Missing minutes between consecutive distinct minutes of each symbol."""
    minutes = candles.select(SYMBOL, TIME).distinct()
    w = Window.partitionBy(SYMBOL).orderBy(TIME)
    with_next = minutes.withColumn("gap_end", F.lead(TIME).over(w))
    span = F.timestamp_diff("MINUTE", F.col(TIME), F.col("gap_end"))
    gaps = with_next.filter(F.timestamp_diff("SECOND", F.col(TIME), F.col("gap_end")) > 60)
    return gaps.select(SYMBOL, F.col(TIME).alias("gap_start"), "gap_end",
                       (span - 1).cast("long").alias("missing_minutes"))


def revision_report(candles: DataFrame) -> DataFrame:
    """Symbol-minutes seen more than once, with first and last revision."""
    agg = (candles.groupBy(SYMBOL, TIME)
           .agg(F.count(F.lit(1)).alias("n_rows"), F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"),
                F.min_by("close", SEQ).alias("first_close"), F.max_by("close", SEQ).alias("last_close")))
    return agg.filter(F.col("n_rows") > 1)


def late_arrivals(candles: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Rows that arrived after a newer minute of the same symbol, each record once.

    ``max_seen`` is the greatest time among the symbol's rows with a smaller
    seq: a running maximum in seq order, computed in two levels so a busy
    symbol is not one task. Rows are bucketed by seq; each bucket's maximum
    and the running maximum over earlier buckets (one row per bucket) are
    joined back, and the rest is a running maximum within the bucket. Copies of a
    record don't change it, so only those among the late rows are dropped.
    """
    bucket = F.floor(F.col(SEQ) / seq_bucket)
    rows = candles.withColumn("_b", bucket)
    per_bucket = rows.groupBy(SYMBOL, "_b").agg(F.max(TIME).alias("_bmax"))
    earlier = Window.partitionBy(SYMBOL).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(SYMBOL, "_b", F.max("_bmax").over(earlier).alias("_prior"))
    within = Window.partitionBy(SYMBOL, "_b").orderBy(SEQ).rangeBetween(Window.unboundedPreceding, -1)
    out = rows.join(prior, [SYMBOL, "_b"]).withColumn("_within", F.max(TIME).over(within))
    max_seen = F.greatest(F.col("_prior"), F.col("_within"))
    out = (out.withColumn("max_seen", max_seen).filter(F.col(TIME) < F.col("max_seen"))
           .dropDuplicates(["topic", "partition", SEQ]))
    return out.select(SYMBOL, SEQ, TIME, "max_seen",
                      F.timestamp_diff("MINUTE", F.col(TIME), F.col("max_seen")).cast("long")
                      .alias("lateness_minutes"))


def wall_clock_collisions(candles: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Symbol-minutes whose wall-clock time occurs twice in ``zone``."""
    hit = candles.filter(is_repeated_wall_clock(F.col(TIME), zone)).dropDuplicates(["topic", "partition", SEQ])
    return (hit.groupBy(SYMBOL, TIME)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq")))


def _normalised(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def symbol_variants(parsed: DataFrame, markets: DataFrame) -> DataFrame:
    """Message symbols that match no market exactly, with the market they probably mean."""
    sym = F.col(SYMBOL)
    rows = parsed.filter(sym.isNotNull() & (sym != ""))
    listed = markets.select(F.col("symbol").alias(SYMBOL))
    unknown = rows.join(listed, [SYMBOL], "left_anti").groupBy(SYMBOL).agg(F.count(F.lit(1)).alias("n_rows"))
    norm = markets.select(_normalised(F.col("symbol")).alias("_norm"), F.col("symbol").alias("_m"))
    norm = norm.groupBy("_norm").agg(F.min("_m").alias("matched_symbol"))
    out = unknown.join(norm, _normalised(unknown[SYMBOL]) == norm["_norm"], "left")
    return out.select(SYMBOL, "n_rows", "matched_symbol")


def topic_routes(parsed: DataFrame) -> DataFrame:
    """Each distinct message symbol (NULL included) with its topic."""
    return parsed.select(SYMBOL).distinct().withColumn("topic", topic_name(F.col(SYMBOL)))


def latest_per_key(archive: DataFrame) -> DataFrame:
    """The greatest-seq archive row of each (symbol, minute), values as stored."""
    kept = archive.filter(F.col(SYMBOL).isNotNull() & F.col(TIME).isNotNull())
    rest = OHLCV + [SEQ]
    return (kept.groupBy(SYMBOL, TIME).agg(F.max_by(F.struct(*rest), F.col(SEQ)).alias("r"))
            .select(SYMBOL, TIME, *[F.col("r." + c).alias(c) for c in rest]))


def resample_candles(archive: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Archive candles resampled into ``width_minutes`` candles per symbol.

    Buckets start at multiples of the width counted from midnight (wall
    clock). Within a bucket only each minute's last revision counts.
    """
    latest = latest_per_key(archive_candles(archive, dedup=False))
    t = F.col(TIME)
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    start = minute_of_day - (minute_of_day % width_minutes)
    bucket = F.timestamp_add("MINUTE", start, F.to_date(t).cast("timestamp_ntz"))
    grouped = latest.withColumn("bucket", bucket).groupBy(SYMBOL, "bucket")
    return grouped.agg(_earliest_non_null("open").alias("open"), F.max("high").alias("high"),
                       F.min("low").alias("low"), _latest_non_null("close").alias("close"),
                       F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_minutes"))


def _earliest_non_null(c: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(TIME)))


def _latest_non_null(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(TIME)))
