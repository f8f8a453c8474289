"""Exact nearest vectors by inner product, through vector approximations.

Each component of a candidate is quantised to one of 256 cells. A scan of the cells
gives an upper bound of each candidate's score for each query. The exact vectors are
then read in the order of their bounds, until the k-th best exact score is above all
bounds that are left, so the result is certain.

Queries and candidates are dealt into blocks, and each task handles one block of
either; the k best of each block are merged in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import ship_package, staged

CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 1_000
CELLS = 256
#: So many queries of a block are handled at once, and so many components of exact vectors.
QUERIES_AT_ONCE = 100
COMPONENTS_AT_ONCE = 4_000_000


def scaled(vector: Column, factor: int = 256) -> Column:
    """Each component x as the integer floor(factor * x)."""
    return F.transform(vector, lambda x: F.floor(factor * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; missing components of shorter ones are 0."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def first_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which candidates can be among the k best: of equal vectors, only those with the k + 1 smallest ids.

    Ties go to the smaller id, and one id may be the query's own.
    """
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    begins = np.append(True, np.diff(same[order]) != 0)
    nth_id = np.cumsum(begins | np.append(True, np.diff(ids[order]) != 0))
    return np.sort(order[nth_id - np.maximum.accumulate(np.where(begins, nth_id, 0)) <= k])


def exact_scores(queries: np.ndarray, vectors: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The inner products of each query with the candidates in its row of ``near``."""
    step = max(1, COMPONENTS_AT_ONCE // (near.shape[1] * max(1, vectors.shape[1])))
    return np.concatenate([np.einsum("qd,qnd->qn", queries[i:i + step], vectors[near[i:i + step]])
                           for i in range(0, len(queries), step)])


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of a block for each query: query numbers, candidate numbers, scores."""
    kept = first_copies(vectors, ids, k)
    found = []
    for i in range(0, len(queries), QUERIES_AT_ONCE):
        asked = slice(i, i + QUERIES_AT_ONCE)
        q, v, scores = _certain_top(queries[asked], query_ids[asked], vectors[kept], ids[kept], k)
        found.append((q + i, kept[v], scores))
    return tuple(np.concatenate(x) for x in zip(*found))


def _certain_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reads exact vectors in the order of their bounds until the k best are certain."""
    low = vectors.min(axis=0)
    width = np.maximum((vectors.max(axis=0) - low) // CELLS + 1, 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    # A component lies within (width - 1) / 2 of its cell's middle.
    half = (width - 1) / 2
    bounds = queries @ (low + cells * width + half).T + (np.abs(queries) @ half)[:, None]
    bounds[query_ids[:, None] == ids] = -np.inf
    slack = 1e-9 * np.abs(bounds, where=np.isfinite(bounds), out=np.zeros_like(bounds)).max() + 0.5
    open_, read, out = np.arange(len(queries)), 4 * k, []
    while len(open_):
        read = min(read, len(ids))
        if read < len(ids):
            parted = np.argpartition(-bounds[open_], read, axis=1)
            near, rest = parted[:, :read], bounds[open_, parted[:, read]]
        else:
            near, rest = np.tile(np.arange(len(ids)), (len(open_), 1)), np.full(len(open_), -np.inf)
        scores = exact_scores(queries[open_], vectors, near)
        real = np.isfinite(bounds[open_[:, None], near])
        order = np.lexsort((ids[near], -scores, ~real))[:, :k]
        best, real = np.take_along_axis(scores, order, 1), np.take_along_axis(real, order, 1)
        sure = (real[:, -1] & (best[:, -1] > rest + slack)) | np.isneginf(rest)
        kept = sure[:, None] & real
        out.append((np.repeat(open_, kept.sum(1)), np.take_along_axis(near, order, 1)[kept], best[kept]))
        open_, read = open_[~sure], read * 4
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``vec_id, vector`` (whole numbers) of queries and candidates -> query_id, rank, vec_id, score.

    The k highest inner products of each query with candidates of other ids, ties to the
    smaller id; all of them where there are fewer. Shorter vectors count as filled up
    with zeros.
    """
    ship_package(queries.sparkSession)
    queries, vectors = staged(queries, "queries"), staged(vectors, "vectors")
    n = vectors.count() // CANDIDATES_PER_BLOCK + 1
    m = queries.count() // QUERIES_PER_BLOCK + 1
    own, other = F.pmod(F.xxhash64("vec_id"), F.lit(n)), F.pmod(F.xxhash64("vec_id"), F.lit(m))
    left = queries.select("vec_id", "vector", other.alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("c"))
    right = vectors.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("q"), own.alias("c"))
    left, right = (x.select("vec_id", "vector", F.col("q").cast("long"), F.col("c").cast("long")) for x in (left, right))

    def block(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(asked) and len(given):
            width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)))
                        for t in (asked, given))
            q_ids, ids = asked["vec_id"].to_numpy(), given["vec_id"].to_numpy()
            q, v, scores = block_top(_matrix(asked["vector"], width), q_ids, _matrix(given["vector"], width), ids, k)
            found = [q_ids[q], ids[v], scores]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in found))))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
            .applyInArrow(block, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
