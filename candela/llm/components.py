"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``a, b`` of linked nodes -> ``node, root``: the smallest node it is connected with, for all but roots.

    Alternates large-star and small-star steps until nothing changes: each node's
    larger neighbours are linked to its smallest neighbour, then the node and its
    smaller ones. Smallest neighbours are aggregated before the shuffle, so a node with
    very many links is no burden to one task. Each step is written to the shared folder.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = staged(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "large_star")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = staged(edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                       .filter("a <> b").distinct(), "small_star")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
