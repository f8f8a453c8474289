"""The candle archive: finished one-minute candles loaded before the message span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.schemas import OHLCV, SEQ, SYMBOL, TIME


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace float NaN by NULL in the given double columns."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def archive_candles(archive: DataFrame, dedup: bool = True) -> DataFrame:
    """Archive rows cleaned for the indicator series.

    Identical rows share a ``seq`` and count once; NaN becomes NULL; rows with
    a NULL symbol or time are dropped. Revised duplicates (same key, new seq)
    all stay: each takes a place in the series.

    With ``dedup=False`` copies are left in, for callers whose next step
    removes them inside its own shuffle (the series operator does, given
    ``copies_share=[seq]``).
    """
    kept = archive.filter(F.col(SYMBOL).isNotNull() & F.col(TIME).isNotNull())
    if dedup:
        kept = kept.dropDuplicates([SEQ])
    return nan_to_null(kept, OHLCV).select(SYMBOL, TIME, SEQ, *OHLCV)
