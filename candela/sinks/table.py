"""The day-partitioned signal table.

Signal rows are stored as Parquet partitioned by the local calendar day.
Writes replace only the day partitions they contain (dynamic partition
overwrite), so writing the same rows again, or rerunning after a failed
write, leaves every (symbol, minute) exactly once. Reads filtered on ``day``
touch only the matching partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.routing import topic_name
from candela.schemas import SIGNAL_COLUMNS, SYMBOL, TIME, SIGNAL_TABLE_SCHEMA
from candela.session import read_written
from candela.sources.archive import nan_to_null

DOUBLE_COLUMNS = ["open", "high", "low", "close", "volume", "SMA_5", "EMA_10", "delta", "gain", "loss",
                  "avg_gain_10", "avg_loss_10", "rs", "RSI_10"]


def table_rows(signals: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Signal rows as stored: NaN as NULL, plus ``topic`` and ``day``."""
    rows = nan_to_null(signals.select(*SIGNAL_COLUMNS, *(extra or [])), DOUBLE_COLUMNS)
    return rows.withColumns({"topic": topic_name(F.col(SYMBOL)), "day": F.to_date(F.col(TIME))})


#: Over how many tasks, and so files, a day is spread where its size can't be measured first.
DAY_PARTS = 8


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows of a day together, so that it gets few files; adaptive execution splits busy days.

    A micro-batch with state runs without adaptive execution, which alone follows the hint.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", "day")
    return rows.repartition("day", F.pmod(F.hash(SYMBOL), F.lit(DAY_PARTS)))


def write_days(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write rows, replacing exactly the partitions present in ``rows``."""
    (_by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or ["day"])).parquet(path))


def append_rows(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    _by_day(rows).write.mode("append").partitionBy(*(partition_by or ["day"])).parquet(path)


def write_signal_table(signals: DataFrame, path: str) -> None:
    write_days(table_rows(signals), path)


def read_signal_table(spark: SparkSession, path: str, day: dt.date | str | None = None) -> DataFrame:
    """Read the table back; with ``day``, only that day's partition is scanned."""
    df = read_written(spark, path, SIGNAL_TABLE_SCHEMA)
    if day is not None:
        df = df.filter(F.col("day") == F.lit(day).cast("date"))
    return df
