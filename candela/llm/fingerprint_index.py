"""Near-duplicate documents by SimHash fingerprints, found with a hierarchical index in Gray order.

Two fingerprints of 64 bits that differ in at most four are equal in at least one of five blocks.
Fingerprints that share a block meet in a cell. There they are sorted by their Gray rank, so that neighbours
differ in few bits, and neighbours are grouped level by level. A group knows which bits all its members
share and what they are. Two groups whose shared bits differ in more places than allowed are
left out as a whole; otherwise their subgroups are compared, which share more bits. Groups whose
members can't differ in more places than allowed are linked as a whole, and groups that are linked already
aren't compared. So large clusters of near copies take little work too.

Equal fingerprints count once. A cell with very many of them is cut into parts, and each two parts meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.session import ship_package, staged

SHINGLE_WORDS = 4
HASH_SEED = 42
DISTANCE = 4
#: The most fingerprints of a cell that one task compares at once, in two parts.
CELL_ROWS = 1 << 16

_GROUP = 8
_PIECE = 1 << 13


def fingerprint(text: str | None) -> int:
    """The SimHash of all runs of four words, repeats included; 0 for a text without words.

    A bit is set if over half of the runs have it in their XXH64. Only A to Z are lower-cased.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _PIECE], ends[at:at + _PIECE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((fingerprint(text.as_py()) for text in batch["text"]), np.uint64, batch.num_rows)
        yield pa.record_batch({"id": batch["id"], "fingerprint": pa.array(marks.view(np.int64))})


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the sequence in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class Forest:
    """Links between items, kept as trees whose roots have the smallest number."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while True:
            above = self.parent[found]
            if (above == found).all():
                return found
            found = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)


class Level:
    """Groups of neighbours: the bits that all members have, those that any has, and where its parts start."""

    def __init__(self, every: np.ndarray, some: np.ndarray, bounds: np.ndarray, first: np.ndarray, starts=None, ends=None):
        self.every, self.some, self.bounds, self.first, self.starts, self.ends = every, some, bounds, first, starts, ends
        self.shared = ~(every ^ some)

    def grouped(self) -> Level:
        counts = -(-np.diff(self.bounds) // _GROUP)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        cell = np.repeat(np.arange(len(counts)), counts)
        starts = self.bounds[cell] + (np.arange(bounds[-1]) - bounds[cell]) * _GROUP
        ends = np.minimum(starts + _GROUP, self.bounds[cell + 1])
        return Level(np.bitwise_and.reduceat(self.every, starts), np.bitwise_or.reduceat(self.some, starts),
                     bounds, self.first[starts], starts, ends)


def near_links(codes: np.ndarray, bounds: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes of a cell that a chain of steps of at most ``distance`` bits connects.

    The codes of cell i are those from bounds[i] to bounds[i + 1]; none is empty. Returns pairs of
    places, fewer than there are codes.
    """
    n = len(codes)
    if not n:
        return (np.empty(0, np.int64),) * 2
    order = np.lexsort((gray_rank(codes), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))
    own = codes[order]
    forest = Forest(n)
    near = np.bitwise_count(own[1:] ^ own[:-1]) <= distance
    near[bounds[1:-1] - 1] = False
    forest.link(np.flatnonzero(near), np.flatnonzero(near) + 1)
    levels = [Level(own, own, bounds, np.arange(n))]
    while (np.diff(levels[-1].bounds) > 1).any():
        levels.append(levels[-1].grouped())

    def classes() -> list[np.ndarray]:
        """For each level, the root that all members of a group have, or -1."""
        forest.parent = forest.roots(np.arange(n))
        low = high = forest.parent
        out = [low]
        for level in levels[1:]:
            low, high = np.minimum.reduceat(low, level.starts), np.maximum.reduceat(high, level.starts)
            out.append(np.where(low == high, low, -1))
        return out

    known, work = classes(), 0
    top = np.arange(len(levels[-1].every))
    left = [(len(levels) - 1, top[i:i + _PIECE], top[i:i + _PIECE]) for i in range(0, len(top), _PIECE)]
    while left:
        at, a, b = left.pop()
        if not at:
            continue
        of_a, of_b = known[at][a], known[at][b]
        apart = (of_a != of_b) | (of_a < 0)
        a, b = a[apart], b[apart]
        above, below = levels[at], levels[at - 1]
        x = (above.starts[a][:, None] + np.arange(_GROUP))[:, :, None]
        y = (above.starts[b][:, None] + np.arange(_GROUP))[:, None, :]
        there = (x < above.ends[a][:, None, None]) & (y < above.ends[b][:, None, None])
        there &= (a != b)[:, None, None] | ((x < y) if at == 1 else (x <= y))
        pair, i, j = np.nonzero(there)
        x, y = x[pair, i, 0], y[pair, 0, j]
        close = np.bitwise_count((below.every[x] ^ below.every[y]) & below.shared[x] & below.shared[y]) <= distance
        x, y = x[close], y[close]
        work += len(pair)
        whole = np.bitwise_count((below.some[x] | below.some[y]) ^ (below.every[x] & below.every[y])) <= distance
        forest.link(below.first[x[whole]], below.first[y[whole]])
        x, y = x[~whole], y[~whole]
        left += [(at - 1, x[i:i + _PIECE], y[i:i + _PIECE]) for i in range(0, len(x), _PIECE)]
        if work > 16 * n:
            known, work = classes(), 0
    roots = forest.roots(np.arange(n))
    linked = np.flatnonzero(roots != np.arange(n))
    return order[linked], order[roots[linked]]


def _cells_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows come sorted by cell, and a cell is held until its last row is there."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        cells = rows["cell"].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
        a, b = near_links(rows["fingerprint"].to_numpy().view(np.uint64), bounds)
        ids = rows["first"].combine_chunks()
        return pa.record_batch({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= CELL_ROWS:
            table = pa.Table.from_batches(held)
            cells = table["cell"].to_numpy()
            done = int(np.searchsorted(cells, cells[-1]))
            if done:
                yield found(table.slice(0, done))
            held = table.slice(done).to_batches()
            rows = len(table) - done
    if rows:
        yield found(pa.Table.from_batches(held))


def in_cells(marks: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``cell, fingerprint, first``: each fingerprint once for each of its blocks, more often in crowded cells."""
    blocks = DISTANCE + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = [F.lit(i << 16) + F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
            for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    entries = marks.withColumn("block", F.explode(F.array(*keys)))
    # At most 5 * 2**13 rows.
    crowded = F.broadcast(entries.groupBy("block").agg(F.count("*").alias("n")).filter(F.col("n") > cell_rows)
                          .select("block", F.ceil(F.col("n") * 2 / cell_rows).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    meetings = F.transform(others, lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part) + 1)
    return (entries.join(crowded, "block", "left")
            .withColumn("meeting", F.explode(F.coalesce(meetings, F.array(F.lit(0).cast("long")))))
            .select((F.col("meeting") * (1 << 20) + F.col("block")).alias("cell"), "fingerprint", "first"))


def similar_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` for each row: the smallest id that similar fingerprints lead to.

    Null texts and texts without words have the fingerprint zero, linked like any other. Texts under four
    words are one run. Rows that share an id are one document; one without an id has the component of its
    fingerprint, null if no row with an id has it. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = dict(texts.dtypes)["id"]
    marked = staged(texts.mapInArrow(_fingerprinted, f"id {kind}, fingerprint long"), "fingerprints")
    firsts = staged(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "different_fingerprints")
    cells = in_cells(firsts.filter("first is not null"))
    links = (cells.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_cells_linked, f"a {kind}, b {kind}"))
    roots = connected_components(links).withColumnRenamed("node", "first")
    components = firsts.join(roots, "first", "left").select("fingerprint", F.coalesce("root", "first").alias("component_id"))
    return marked.join(components, "fingerprint").select("id", "fingerprint", "component_id")
