"""Centroid clustering of integer vectors with 64 components, by bit planes and popcounts.

Bit p of all 64 components of a vector makes one 64-bit number, its plane p. The dot
product of two vectors is then the sum, over all pairs of their planes, of the number of bits that both
have, times the weights of the planes. The highest plane holds the sign and has a negative
weight. So dot products and squared distances are exact, and a vector takes 8 bytes for each bit
of its largest component. Sums for new centroids are counted bit by bit from the planes too.

Tasks send on one sum for each cluster and component; only those and the centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.textscan import list_column
from candela.session import ship_package, staged

COMPONENTS = 64
#: With more bits, a sign included, the squared distance of two vectors may not fit into 64 bits.
MOST_BITS = 28


def plane_weights(bits: int) -> list[int]:
    return [1 << p for p in range(bits - 1)] + [-(1 << (bits - 1))]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The planes of each row of 64 integers, lowest first."""
    planes = [np.packbits(((values >> p) & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for p in range(bits)]
    return np.concatenate(planes, axis=1) if len(values) else np.empty((0, bits), np.uint64)


def plane_bits(plane: np.ndarray) -> np.ndarray:
    """The 64 bits of each number, a row for each."""
    return np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of each component over all rows."""
    return sum(w * plane_bits(planes[:, p]).sum(axis=0, dtype=np.int64) for p, w in enumerate(plane_weights(planes.shape[1])))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of each row of ``a`` with each row of ``b``, both as planes."""
    out = np.zeros(np.broadcast_shapes(a[..., 0].shape, b[..., 0].shape), np.int64)
    for p, of_a in enumerate(plane_weights(a.shape[-1])):
        for q, of_b in enumerate(plane_weights(b.shape[-1])):
            out += np.int64(of_a * of_b) * np.bitwise_count(a[..., p] & b[..., q])
    return out


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the first of equally near ones, and the squared distance."""
    squares = dot_products(centroids, centroids) - 2 * dot_products(planes[:, None], centroids[None])
    cluster = squares.argmin(axis=1)
    return cluster, squares[np.arange(len(planes)), cluster] + dot_products(planes, planes)


def _planes_of(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    return batch["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, bits)


def _packed(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(batch["vector"].flatten().to_numpy().reshape(-1, COMPONENTS), bits)
            yield pa.record_batch({"id": batch["id"], "planes": list_column(
                planes.ravel().view(np.int64), np.arange(len(planes) + 1) * bits, pa.int64())})
    return run


def _summed(centroids: np.ndarray):
    """For each cluster and component of a task, the sum and the number of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _planes_of(batch, centroids.shape[1])
            cluster, _ = nearest_centroids(planes, centroids)
            for c in np.unique(cluster):
                own = planes[cluster == c]
                totals[c] += component_sums(own)
                counts[c] += len(own)
        for c in np.flatnonzero(counts):
            yield pa.record_batch({"cluster": pa.array(np.full(COMPONENTS, c, np.int32)), "component": pa.array(np.arange(COMPONENTS, dtype=np.int32)),
                                   "total": pa.array(totals[c]), "n": pa.array(np.full(COMPONENTS, counts[c]))})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_planes_of(batch, centroids.shape[1]), centroids)
            yield pa.record_batch({"id": batch["id"], "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})
    return run


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
              vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector.

    A component x counts as the integer floor(scale * x). Only vectors of exactly 64 components take part, none of
    them null or not finite. Centroids start as the vectors whose id has the smallest SHA-256 of
    ``seed:id``, and each round moves them to the rounded-down mean of their vectors. A centroid without
    vectors stays. With fewer vectors than clusters, each starts as a centroid. Equal vectors, and rows that share an id,
    are assigned one by one; an empty table gives an empty result. Components too large for exact distances in 64 bits
    raise an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col(f"`{vector}`")
    usable = (F.size(v) == COMPONENTS) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(f"`{vec_id}`").alias("id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    least, most = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    bits = 1 + max(int(least or 0) ^ (-1 if (least or 0) < 0 else 0), int(most or 0), 1).bit_length()
    if bits > MOST_BITS:
        raise ValueError(f"components from {least} to {most} are too large for exact squared distances")
    kind = dict(kept.dtypes)["id"]
    table = staged(kept.mapInArrow(_packed(bits), f"id {kind}, planes array<long>"), "bit_planes")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = table.orderBy(start, "planes").limit(clusters).collect()
    centroids = np.array([row.planes for row in first], np.int64).view(np.uint64).reshape(-1, bits)
    for _ in range(rounds):
        sums = (table.mapInArrow(_summed(centroids), "cluster int, component int, total long, n long")
                .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        values = np.stack([plane_bits(centroids[:, p]).astype(np.int64) * w for p, w in enumerate(plane_weights(bits))]).sum(axis=0)
        for row in sums:
            values[row.cluster, row.component] = row.total // row.n
        centroids = bit_planes(values, bits)
    values = np.stack([plane_bits(centroids[:, p]).astype(np.int64) * w for p, w in enumerate(plane_weights(bits))]).sum(axis=0)
    assigned = staged(table.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long"), "assigned")
    names = spark.createDataFrame([(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
                                   for c, row in enumerate(values.tolist())], "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.sum("distance")).first()[0]
    # One row for each cluster.
    summary = F.broadcast(inertia.join(names, "cluster"))
    return assigned.join(summary, "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256")
