"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its shingles of five words, each weighing as much as it
occurs. Darts are thrown at every unit of weight: a seeded hash says how many darts land
in each cell of its region, how early each lands and which coordinate of the signature
it is for. Each coordinate keeps its earliest dart, so two documents agree in a
coordinate with the probability of their weighted Jaccard similarity, and the work for
a document is about its length plus t log t for t coordinates.

Equal texts are one class from the start, and only one of them goes on. Coordinates
are joined in bands. In each bucket all documents are compared with one of them,
exactly, by their shingles, and those unlike it with their neighbours in the order of the
distance from it. So a bucket costs two or three comparisons for each document, not one for
each pair. Documents that share a bucket and still are in different classes are then joined
on their rarest shingles, of which similar documents must have one in common. Classes are
the connected components of the documents found alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.columns import free_name
from candela.llm.components import connected_components
from candela.llm.textscan import list_column, mixed, owners, shingles, slices, words
from candela.session import ship_package, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 8
COORDINATES = BANDS * BAND_ROWS

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Up to which share of all cells a cell has 0, 1, 2 ... darts: the Poisson distribution of mean 1.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))


def weight_units(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each unit of weight: the n-th occurrence of a shingle in its text has one of its own."""
    own = hashes ^ mixed(owners(bounds).astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order[1:]] != own[order[:-1]]
    at = np.arange(len(own))
    nth = np.empty(len(own), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(hashes + nth * _STEP)


def dart_signatures(units: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart for each coordinate, a row for each text; texts without shingles have none.

    Enough cells are opened that a coordinate stays without a dart in about one text of
    twenty; it then counts as different from all others.
    """
    weights = np.diff(bounds)
    depth = np.ceil(coordinates * (np.log(coordinates) + 3) / np.maximum(weights, 1)).astype(np.int64)
    owner = owners(bounds)
    unit = np.repeat(np.arange(len(units)), depth[owner])
    first = np.cumsum(depth[owner]) - depth[owner]
    cell = (np.arange(len(unit)) - first[unit]).astype(np.uint64)
    seeds = mixed(units[unit] + (cell + np.uint64(1)) * _STEP)
    thrown = np.searchsorted(_DARTS, (seeds >> np.uint64(11)) * 2.0 ** -53)
    out = np.full(len(weights) * coordinates, _EMPTY)
    for n in range(int(thrown.max(initial=0))):
        hit = np.flatnonzero(thrown > n)
        dart = mixed(seeds[hit] + np.uint64(n + 1))
        # When it lands, 20 bits of the fraction, before 32 bits that identify the dart.
        value = (cell[hit] << np.uint64(52)) | (dart >> np.uint64(44) << np.uint64(32)) | (mixed(dart) >> np.uint64(32))
        np.minimum.at(out, owner[unit[hit]] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64), value)
    return out.reshape(-1, coordinates)


def band_keys(signatures: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """A key for each band of each text, equal where the band's coordinates are."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for j in range(rows):
        keys = mixed(keys * _STEP + bands[:, :, j])
    return keys


def _text_units(part) -> tuple[np.ndarray, np.ndarray]:
    found = words(part)
    hashes, bounds = shingles(found.hashes, found.bounds, SHINGLE_WORDS)
    return weight_units(hashes, bounds), bounds


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        units, bounds = _text_units(part)
        full = np.diff(bounds) > 0
        keys = band_keys(dart_signatures(units, bounds))[full]
        ends = np.concatenate([[0], np.cumsum(full * BANDS)])
        yield pa.record_batch({"id": part.rows["id"], "copy_of": part.rows["copy_of"],
                               "bands": list_column(keys.ravel().view(np.int64), ends, pa.int64())})


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        units, bounds = _text_units(part)
        yield pa.record_batch({"id": part.rows["id"],
                               "units": list_column((units >> np.uint64(32)).astype(np.uint32).view(np.int32), bounds, pa.int32())})


def distances(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with their ``distance``: 1 less their weighted Jaccard similarity."""
    both = (pairs.join(units.select(F.col("id").alias("b"), F.col("units").alias("of_b")), "b")
            .join(units.select(F.col("id").alias("a"), F.col("units").alias("of_a")), "a"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", (1 - common / (F.size("of_a") + F.size("of_b") - common)).alias("distance"))


def bucket_links(entries: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between similar documents of the same buckets; ``entries`` has ``id, band``.

    The members of a bucket are first compared with its hub: the document that meets
    most others in all buckets, such as the original of many changed copies. Those unlike the
    hub are then compared with their neighbours in the order of the distance from it, since
    documents that are alike are about as far from any third one. That leaves few
    documents that share a bucket but no class; :func:`remaining_links` finds all links between them.
    """
    far = 1 - similarity + 1e-9
    sizes = entries.groupBy("band").agg(F.count("*").alias("n"))
    meetings = entries.join(sizes, "band").groupBy("id").agg(F.sum("n").alias("met"))
    entries = staged(entries.join(meetings, "id"), "entries")
    hubs = entries.groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("hub"))
    entries = staged(entries.join(hubs, "band").filter("id <> hub").select("id", "band", "hub"), "hub_entries")
    by_hub = staged(distances(entries.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), units), "hub_distances")
    placed = entries.join(by_hub.select(F.col("a").alias("hub"), F.col("b").alias("id"), "distance"), ["hub", "id"])
    following = F.lead(F.struct("id", "distance")).over(Window.partitionBy("band").orderBy("distance", "id"))
    neighbours = (placed.withColumn("next", following).filter(F.greatest("distance", "next.distance") > far)
                  .select(F.least("id", "next.id").alias("a"), F.greatest("id", "next.id").alias("b")).distinct())
    beside = distances(neighbours.filter("a is not null and a <> b"), units)
    links = staged(by_hub.unionByName(beside).filter(F.col("distance") <= far).select("a", "b"), "near_links")
    members = entries.select("id", "band").union(entries.select("hub", "band").distinct())
    return links.unionByName(remaining_links(members, links, units, similarity))


def remaining_links(members: DataFrame, links: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between similar documents that share a bucket (``id, band``) but that ``links`` don't connect."""
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    classed = members.join(roots, "id", "left").select("id", "band", F.coalesce("root", "id").alias("class"))
    mixed_bands = classed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    left = staged(classed.join(mixed_bands.select("band"), "band").select("id", "class").distinct(), "unlinked")
    return links_between(left, units, similarity)


def links_between(classed: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """All links ``a, b`` between similar documents of different classes; ``classed`` has ``id, class``.

    Two documents of n and m shingles with the similarity s have at least s / (1 + s) * (n + m) in common. So
    in any order of all shingles, their first common one has enough others behind it in both. That leaves
    the first 1 - s of the longer document to look at and still less of the shorter one. With the
    rarest shingles first, a document that differs from a shared template by too many shingles of its own meets no other there.
    """
    shingle = (units.dropDuplicates(["id"]).join(classed, "id")
               .select("id", "class", F.size("units").alias("n"), F.explode("units").alias("unit")))
    counts = shingle.groupBy("unit").agg(F.count("*").alias("seen"))
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("seen", "unit"))
    first = staged(shingle.join(counts, "unit").withColumn("behind", F.col("n") - rarest + 1)
                   .filter(F.col("behind") >= F.col("n") * similarity - 1e-6)
                   .filter("seen > 1").select("unit", "class", "id", "n", "behind"), "rare_shingles")
    share = similarity / (1 + similarity)
    longer = first.select("unit", *[F.col(c).alias(f"{c}_b") for c in ("class", "id", "n", "behind")])
    alike = ((F.col("class") != F.col("class_b")) & (F.struct("n", "id") < F.struct("n_b", "id_b"))
             & (F.least("behind", "behind_b") >= share * (F.col("n") + F.col("n_b")) - 1e-6))
    shorter = first.filter(F.col("behind") >= 2 * share * F.col("n") - 1e-6)
    pairs = shorter.join(longer, (shorter["unit"] == longer["unit"]) & alike).select(
        F.col("id").alias("a"), F.col("id_b").alias("b")).distinct()
    return distances(pairs, units).filter(F.col("distance") <= 1 - similarity + 1e-9).select("a", "b")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, class_id`` of all documents; a class is named by its smallest id.

    Texts under five words are one shingle. Null texts read as empty; texts without
    words are alike only if they are equal. Rows that share an id are one document. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["id"]
    signed = staged(texts.select("id", F.unhex(F.md5("text")).alias("copy_of"), "text")
                    .mapInArrow(_signed, f"id {kind}, copy_of binary, bands array<long>"), "signatures")
    firsts = staged(signed.groupBy("copy_of").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")),
                    "different_texts")
    entries = firsts.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    entries = staged(entries.join(shared, "band"), "shared_bands")
    members = entries.select("id").distinct()
    units = staged(texts.join(members, "id", "left_semi")
                   .mapInArrow(_weighed, f"id {kind}, units array<int>"), "shingles")
    roots = connected_components(bucket_links(entries, units, similarity)).withColumnRenamed("node", "first")
    classes = (firsts.select("copy_of", "first").join(roots, "first", "left")
               .withColumn("first", F.coalesce("root", "first")))
    return signed.select("id", "copy_of").join(classes, "copy_of").select(
        F.col("id").alias("doc_id"), F.col("first").alias("class_id"))


def keep_one_each(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id."""
    others = duplicate_classes(docs, similarity, doc_id, text).filter("doc_id <> class_id")
    name = free_name(docs.columns, "duplicate_id")
    return docs.join(staged(others.select(F.col("doc_id").alias(name)).distinct(), "duplicates"),
                     F.col(f"`{doc_id}`") == F.col(name), "left_anti")
