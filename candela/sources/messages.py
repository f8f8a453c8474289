"""Candle message records: reading, de-duplicating and parsing.

A message record carries one poll of a symbol's current minute as a JSON
payload. Records are identified by (topic, partition, offset); a record that
was landed twice appears as two identical rows and counts once. A re-sent
message has a new offset and is a distinct record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.timefmt import parse_wall_clock
from candela.schemas import OHLCV, SEQ, SYMBOL, TIME

RECORD_ID = ["topic", "partition", "offset"]

# Reference SQL (DuckDB dialect) for parse_candles, written independently of the
# Spark parser: one row per distinct record, fields typed by their JSON type,
# NaN / Infinity tokens read as null, anything but a JSON object giving NULLs.
PARSE_CANDLES_SQL = r"""
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset" AS seq,
         regexp_replace(regexp_replace(decode(value),
           '([\[:,]\s*)(?:[-+]?Infinity|[-+]?NaN)(\s*[,\]}])', '\1null\2', 'g'),
           '([\[:,]\s*)(?:[-+]?Infinity|[-+]?NaN)(\s*[,\]}])', '\1null\2', 'g') AS b
  FROM candle_messages),
obj AS (SELECT *, CASE WHEN json_valid(b) THEN CASE WHEN json_type(b) = 'OBJECT' THEN b END END AS jb FROM raw)
SELECT topic, "partition", seq,
  CASE WHEN json_type(jb, '$.stock_symbol') = 'VARCHAR' THEN json_extract_string(jb, '$.stock_symbol') END
    AS stock_symbol,
  CASE WHEN json_type(jb, '$.local_time') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(jb, '$.local_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(json_extract_string(jb, '$.local_time'), '%Y-%m-%d %H:%M:%S') END AS local_time,
  CASE WHEN json_type(jb, '$.open') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(jb, '$.open') AS DOUBLE) END AS open,
  CASE WHEN json_type(jb, '$.high') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(jb, '$.high') AS DOUBLE) END AS high,
  CASE WHEN json_type(jb, '$.low') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(jb, '$.low') AS DOUBLE) END AS low,
  CASE WHEN json_type(jb, '$.close') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(jb, '$.close') AS DOUBLE) END AS close,
  CASE WHEN json_type(jb, '$.volume') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(jb, '$.volume') AS DOUBLE) END AS volume
FROM obj
"""

# Reference SQL (DuckDB dialect) for record_replay_dedup.
RECORD_REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM candle_messages
"""


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Message records stored as a Parquet table (``key, value, topic, partition, offset, timestamp``)."""
    return spark.read.parquet(path)


def dedup_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): landed copies are identical, any one serves."""
    return messages.dropDuplicates(RECORD_ID)


# Payload schemas. The text fields are read as variants so their JSON type can
# be checked: a number where a string belongs gives NULL, not its digits.
# Number fields are read as doubles: a string there gives NULL for that field
# alone, the NaN token gives NaN (turned into NULL). Only a value that comes
# out infinite is looked at again, to tell a number from a string such as
# "Infinity".
PAYLOAD_SCHEMA = ("array<struct<stock_symbol:variant, local_time:variant, open:double, high:double, low:double, "
                  "close:double, volume:double>>")
# For the validity check, every field is a variant, so that no type mismatch voids a record.
_CHECK_SCHEMA = PAYLOAD_SCHEMA.replace("double", "variant")


def _only_object(value: Column, schema: str) -> Column:
    """The value's JSON object, or NULL if it isn't one or anything else stands beside it.

    It is read as the only element of an array: the reader ignores what follows a
    complete value, but not inside an array.
    """
    text = F.trim(value.cast("string"), F.lit(" \t\r\n"))
    text = F.when(text.startswith("{") & text.endswith("}"), F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(text, schema, {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 1, a[0]))[0]


def parsed_payload(value: Column) -> Column:
    """The payload parsed into a struct with :data:`PAYLOAD_SCHEMA`.

    Text that is not a JSON object (invalid, truncated, ``null``, an array)
    parses to NULL in every field.
    """
    return _only_object(value, PAYLOAD_SCHEMA)


def payload_is_object(value: Column) -> Column:
    """True when the value is a complete JSON object (false for NULL values).

    This parses the value a second time. A payload that :func:`parsed_payload` could read is an
    object anyway, so only the few others need it.
    """
    return _only_object(value, _CHECK_SCHEMA).isNotNull()


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _json_number(d: Column, value: Column, name: str) -> Column:
    """A JSON number as a double; the NaN token, strings and nulls give NULL.

    The typed parse already gives NULL for strings, except the few it reads as
    special values; NaN is dropped here, and an infinite value is kept only when
    the field is not written as a string (checked on the raw text, and only
    for such rows).
    """
    quoted = value.cast("string").rlike('"' + name + r'"\s*:\s*"')
    infinite = F.abs(d) == F.lit(float("inf"))
    return F.when(F.isnan(d), F.lit(None)).when(infinite & quoted, F.lit(None)).otherwise(d)


def payload_fields(parsed: Column, value: Column) -> list[Column]:
    """The seven typed payload fields of a message value (binary UTF-8 JSON).

    * ``stock_symbol``: the JSON string as is (case and spaces kept), else NULL;
    * ``local_time``: a JSON string of exactly ``yyyy-MM-dd HH:mm:ss`` naming a
      real date and time, as a zone-less wall-clock time, else NULL;
    * prices and volume: JSON numbers as doubles; NaN tokens, strings, nulls
      and missing fields give NULL.

    A NULL value, text that is not valid JSON, or JSON that is not an object
    gives NULL in all seven fields. ``parsed`` is the column holding
    :func:`parsed_payload`; it must be a column of an earlier projection, so
    that the JSON is parsed once and not once per field.
    """
    p = parsed
    fields = [_json_string(p[SYMBOL]).alias(SYMBOL), parse_wall_clock(_json_string(p[TIME])).alias(TIME)]
    fields += [_json_number(p[c], value, c).alias(c) for c in OHLCV]
    return fields


def parse_candles(messages: DataFrame, dedup: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed candle rows that keep topic, partition and arrival order.

    One row per distinct record (when ``dedup``), with ``seq`` = offset.
    Rows are kept whatever is NULL; see :func:`payload_fields`. ``carry`` names
    further columns of the messages to keep. Copies are dropped after the parse, so
    that typed fields are shuffled and not payloads.
    """
    with_payload = messages.select("topic", "partition", F.col("offset").alias(SEQ), "value", *carry,
                                   parsed_payload(F.col("value")).alias("_payload"))
    parsed = with_payload.select("topic", "partition", SEQ, *carry,
                                 one_row(payload_fields(F.col("_payload"), F.col("value"))))
    return parsed.dropDuplicates(["topic", "partition", SEQ]) if dedup else parsed


def one_row(fields: list[Column]) -> Column:
    """Emit the fields through a one-row generator.

    Filters on generated columns are not pushed below the generator, so a
    later ``filter`` on, say, the symbol does not copy the JSON parse into
    the filter condition (which would parse each record again).
    """
    return F.inline(F.array(F.struct(*fields)))


def usable_candles(parsed: DataFrame) -> DataFrame:
    """Parsed candles that can join a series: symbol present and non-empty, time present."""
    return parsed.filter(F.col(SYMBOL).isNotNull() & (F.col(SYMBOL) != "") & F.col(TIME).isNotNull())


def message_candles(messages: DataFrame) -> DataFrame:
    """Candles of the message stream, ready for the series operators.

    Landed copies share (topic, partition, offset) and parse to the same
    (symbol, time), so de-duplication happens inside the series operator's
    per-minute pass instead of a separate shuffle (see
    :func:`candela.operators.series.locate`); this function only parses and
    filters.
    """
    return usable_candles(parse_candles(messages, dedup=False))
