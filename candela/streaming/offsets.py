"""Which records of each topic partition earlier micro-batches had, as ranges of offsets.

A partition's records mostly come in long runs, so its ranges stay few however many records it
holds, and a micro-batch can be compared with everything before it without reading stored records back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.session import read_written, staged

PARTITION = ["topic", "partition"]
RANGES_SCHEMA = "topic string, partition int, first long, last long, version long"
#: Ranges are found, merged and looked up within stretches of so many offsets, so that a busy partition is spread over
#: tasks, also where most of its offsets are missing and ranges are many.
STRETCH = 1 << 10


def by_stretch(ranges: DataFrame) -> DataFrame:
    """``ranges`` cut at the borders of stretches, with their ``_stretch``."""
    start = F.col("_stretch") * STRETCH
    number = [F.floor(F.col(c) / STRETCH) for c in ("first", "last")]
    return (ranges.withColumn("_stretch", F.explode(F.sequence(*number)))
            .select(*PARTITION, "_stretch", F.greatest("first", start).alias("first"), F.least("last", start + STRETCH - 1).alias("last")))


def _merged(ranges: DataFrame, within: list[str]) -> DataFrame:
    """``ranges`` with those that overlap or touch made one, for each value of the columns ``within``."""
    order = Window.partitionBy(*within).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reach + 1, 0).otherwise(1)
    return (ranges.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*within, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*PARTITION, "first", "last"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` with those that overlap or touch made one.

    Only those that reach a border of their stretch, at most two for each, are compared across stretches.
    """
    found = staged(_merged(by_stretch(ranges), [*PARTITION, "_stretch"]), "offset_ranges")
    at_border = (F.pmod("first", F.lit(STRETCH)) == 0) | (F.pmod("last", F.lit(STRETCH)) == STRETCH - 1)
    return found.filter(~at_border).unionByName(_merged(found.filter(at_border), PARTITION))


def ranges_of(records: DataFrame) -> DataFrame:
    """The ranges of the offsets in ``records`` within each stretch."""
    places = (records.select(*PARTITION, "offset", F.floor(F.col("offset") / STRETCH).alias("_stretch"))
              .dropna().distinct())
    order = Window.partitionBy(*PARTITION, "_stretch").orderBy("offset")
    return (places.withColumn("_run", F.col("offset") - F.row_number().over(order)).groupBy(*PARTITION, "_stretch", "_run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(*PARTITION, "first", "last"))


def unseen(records: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """The records that no earlier micro-batch had; notes this one's offsets at ``path``.

    Each micro-batch writes a small version of all ranges so far. One that runs again reads the version before its own, so it finds
    the same records as the first time. Copies within ``records`` stay.
    """
    versions = read_written(records.sparkSession, path, RANGES_SCHEMA).filter(F.col("version") < epoch_id)
    newest = versions.agg(F.max("version")).first()[0]
    before = versions.filter(F.col("version") == newest).drop("version")
    merged_ranges(before.unionByName(ranges_of(records))).write.mode("overwrite").parquet(f"{path}/version={epoch_id}")
    if newest is None:
        return records
    r, b = records.alias("r"), by_stretch(before).alias("b")
    same = [F.col(f"r.{c}") == F.col(f"b.{c}") for c in PARTITION]
    return r.join(b, [*same, F.floor(F.col("r.offset") / STRETCH) == F.col("b._stretch"),
                      F.col("r.offset").between(F.col("b.first"), F.col("b.last"))], "left_anti")
