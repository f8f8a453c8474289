"""A uniform random shuffle into shards of exact sizes.

The rows are staged as files. A communication matrix says how many rows of each
file go to each part of a shard; it is drawn from the multivariate hypergeometric
distribution, as if all rows were shuffled at once. Each task permutes the rows of
its file by a seeded generator and deals them out by its row of the matrix; after
the exchange, each part is permuted again. Any order of all rows is equally
likely, and shard sizes differ by at most one.

The driver holds one count for each file. A task draws its own row of the matrix
by halving the range of files, with a generator seeded by the range, so that all
tasks agree on the whole matrix without anyone holding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.columns import free_name
from candela.session import ship_package, staged

#: The most rows of a part of a shard, which one task permutes.
PART_ROWS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n rows, drawn without replacement, are among the ``good`` ones."""
    if good + bad < 1_000_000_000:  # the most that numpy's generator takes
        return int(rng.hypergeometric(good, bad, n))
    # By the inverse of the distribution function, over 12 standard deviations around the mean.
    total = good + bad
    mean = n * good / total
    spread = 12 * (mean * bad / total * (total - n) / max(total - 1, 1)) ** 0.5 + 12
    k = np.arange(max(0, n - bad, int(mean - spread)), min(n, good, int(mean + spread)) + 1, dtype=float)
    steps = np.log((good - k[:-1]) / (k[:-1] + 1) * ((n - k[:-1]) / (bad - n + k[:-1] + 1)))
    log_p = np.concatenate([[0], np.cumsum(steps)])
    p = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[np.searchsorted(p, rng.random() * p[-1], side="right")])


def matrix_row(files: np.ndarray, parts: np.ndarray, file: int, seed: int) -> np.ndarray:
    """How many rows of the file go to each part; ``files`` and ``parts`` hold all sizes, of equal sums."""
    upto = np.concatenate([[0], np.cumsum(files)])
    low, high, free = 0, len(files), parts.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n, rest, left = int(upto[middle] - upto[low]), int(free.sum()), np.zeros_like(free)
        for j, size in enumerate(free.tolist()):
            rest -= size
            left[j] = hypergeometric(rng, size, rest, n)
            n -= int(left[j])
        low, high, free = (low, middle, left) if file < middle else (middle, high, free - left)
    return free


def part_sizes(rows: int, shards: int, part_rows: int = PART_ROWS) -> pd.DataFrame:
    """The parts that make up the shards: shard, offset (the slot of the part's first row), size."""
    out = []
    for shard in range(shards):
        size = rows // shards + (shard < rows % shards)
        edges = np.linspace(0, size, -(-size // part_rows) + 1).astype(np.int64) if size else np.zeros(1, np.int64)
        out += [(shard, int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(out, columns=["shard", "offset", "size"])


def shuffled(rows: DataFrame, shards: int = 16, seed: int = 0, part_rows: int = PART_ROWS) -> DataFrame:
    """All rows with two more columns: ``shard`` and ``slot``, the place within it from 0.

    Equal rows are dealt one by one like any others, and values, null or not, play no
    part. Fewer rows than shards leave the last shards empty. Where the table has a
    column of that name, the new one gets underscores in front.
    """
    ship_package(rows.sparkSession)
    table = staged(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "shuffle",
                   maxRecordsPerFile=part_rows)
    table = table.select("row", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    counts = sorted((r.file, r.n) for r in table.groupBy("file").agg(F.count("*").alias("n")).collect())
    numbers = {name: i for i, (name, _) in enumerate(counts)}
    files = np.array([n for _, n in counts], np.int64)
    parts = part_sizes(int(files.sum()), shards, part_rows)
    sizes = parts["size"].to_numpy()

    @F.pandas_udf("long")
    def part_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, order, upto = None, None, None
        for names, at in batches:
            out = np.empty(len(at), np.int64)
            for name in names.unique():
                if name != known:
                    known, file = name, numbers[name]
                    order = np.random.default_rng([seed, file]).permutation(files[file])
                    upto = np.cumsum(matrix_row(files, sizes, file, seed))
                here = (names == name).to_numpy()
                out[here] = np.searchsorted(upto, order[at.to_numpy()[here]], side="right")
            yield pd.Series(out)

    places = rows.sparkSession.createDataFrame(
        [(i, *map(int, p)) for i, p in enumerate(parts[["shard", "offset"]].to_numpy())],
        "part long, shard int, offset long")
    again = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "file", "at"), "file", "at")
    shard, slot = free_name(rows.columns, "shard"), free_name(rows.columns, "slot")
    return (table.withColumn("part", part_of("file", "at")).withColumn("place", F.row_number().over(again) - 1)
            .join(places, "part")
            .select("row.*", F.col("shard").alias(shard), (F.col("offset") + F.col("place")).alias(slot)))
