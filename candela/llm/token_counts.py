"""Token counts under a unigram model, with one forward pass over a trie of pre-tokens.

A pre-token is a word with the single space before it; other white space counts one
token a byte. The different pre-tokens of a batch are put into a trie, level by level.
The forward score of a node is that of the best segmentation of the bytes that lead to
it. It depends on nothing below, so words that begin alike share the work, and the
number of tokens is read off at the node where a word ends.

Public vocabulary files give pieces in the order of their frequency but no
probabilities. :func:`fitted_scores` estimates them from the words of all documents by
expectation maximisation: Spark counts the different words once, then each step
finds how often every piece is expected to be used and sends only those sums on. The start
follows Zipf's law.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candela.llm.columns import free_name
from candela.llm.textscan import NON_SPACE, Slice, slices, span_hashes, spans
from candela.session import discard, ship_package, staged

#: Texts of so many bytes share a trie.
TRIE_BYTES = 2 << 20
#: Steps of the fit; later ones hardly change a score.
STEPS = 3
#: Uses that each piece has besides those in the documents, so that none becomes impossible.
PRIOR = 0.1
#: Longer words are fitted in parts of so many bytes.
FIT_BYTES = 256
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def piece_scores(folder: str) -> dict[bytes, float]:
    """The log probability of each piece of the vocabulary; single bytes, which all words can fall back on, come last."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}
    places = {piece: rank if len(piece) > 1 else len(ranks) for piece, rank in ranks.items()}
    total = np.log(sum(1 / (place + 3) for place in places.values()))
    return {piece: -np.log(place + 3) - total for piece, place in places.items()}


class Level(NamedTuple):
    """The nodes of a trie at one depth."""

    size: int
    #: The spans that end at this depth, and their nodes.
    ended: np.ndarray
    nodes: np.ndarray
    #: The pieces that end here, by length: the length, their nodes, the nodes where they begin and their places in the vocabulary.
    pieces: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]


class Pieces:
    """The vocabulary as sorted hashes for each length of pieces, with the scores in the order of ``scores``."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = np.array(list(scores.values()))
        by_length: dict[int, list[tuple[int, int]]] = {}
        for place, piece in enumerate(scores):
            value = 0
            for byte in piece:
                value = (value * int(_FACTOR) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            by_length.setdefault(len(piece), []).append((value, place))
        self.tables = {}
        for length, rows in sorted(by_length.items()):
            hashes, places = zip(*sorted(rows))
            self.tables[length] = np.array(hashes, np.uint64), np.array(places), np.uint64(pow(int(_FACTOR), length, 1 << 64))

    def levels(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[Level]:
        """The trie of the byte spans from its root down, with the pieces that fit at each node."""
        left, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        parents, hashes, depth, pieces = [None], [np.zeros(1, np.uint64)], 0, []
        while len(left):
            done = ends[left] - starts[left] == depth
            yield Level(len(hashes[depth]), left[done], node[done], pieces)
            left, node = left[~done], node[~done]
            if not len(left):
                break
            children, node = np.unique(node * 256 + data[starts[left] + depth], return_inverse=True)
            depth += 1
            parents.append(children >> 8)
            hashes.append(hashes[-1][parents[-1]] * _FACTOR + (children & 255).astype(np.uint64) + np.uint64(1))
            above, at, pieces = np.arange(len(children)), depth, []
            for length, (known, places, power) in self.tables.items():
                if length > depth:
                    break
                while at > depth - length:
                    above, at = parents[at][above], at - 1
                wanted = hashes[depth] - hashes[at][above] * power
                found = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = np.flatnonzero(known[found] == wanted)
                pieces.append((length, hit, above[hit], places[found[hit]]))

    def best_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many pieces the best segmentation of each byte span has."""
        out = np.zeros(len(starts), np.int64)
        scores, counts = [], []
        for depth, level in enumerate(self.levels(data, starts, ends)):
            best, used = np.full(level.size, -np.inf if depth else 0.0), np.zeros(level.size, np.int64)
            for length, hit, above, piece in level.pieces:
                score = scores[depth - length][above] + self.scores[piece]
                better = score > best[hit]
                best[hit[better]] = score[better]
                used[hit[better]] = counts[depth - length][above[better]] + 1
            scores.append(best)
            counts.append(used)
            out[level.ended] = used[level.nodes]
        return out

    def expected_uses(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the byte spans, of which span i occurs ``times[i]`` times.

        Down the trie, each node gets the total probability of all segmentations that lead to it. On the way back, the
        spans that end at or pass a node are dealt to the pieces that end there, by their share of that total.
        """
        levels = list(self.levels(data, starts, ends))
        totals: list[np.ndarray] = []
        for depth, level in enumerate(levels):
            total = np.full(level.size, -np.inf if depth else 0.0)
            for length, hit, above, piece in level.pieces:
                total[hit] = np.logaddexp(total[hit], totals[depth - length][above] + self.scores[piece])
            totals.append(total)
        passing = [np.bincount(level.nodes, times[level.ended], level.size).astype(float) for level in levels]
        used, uses = [np.zeros(0, np.int64)], [np.zeros(0)]
        for depth in range(len(levels) - 1, 0, -1):
            for length, hit, above, piece in levels[depth].pieces:
                share = np.exp(totals[depth - length][above] + self.scores[piece] - totals[depth][hit]) * passing[depth][hit]
                passing[depth - length] += np.bincount(above, share, levels[depth - length].size)
                used.append(piece)
                uses.append(share)
        return np.bincount(np.concatenate(used), np.concatenate(uses), len(self.scores))


def pretokens(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of the words of a slice, each with the single space before it."""
    starts, ends = spans(part.data, part.bounds, NON_SPACE)
    owner = np.searchsorted(part.bounds, starts, side="right") - 1
    spaced = (starts > part.bounds[owner]) & (part.data[np.maximum(starts - 1, 0)] == 0x20)
    return starts - spaced, ends, owner


def _count_words(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            starts, ends, _ = pretokens(part)
            parts = -(-(ends - starts) // FIT_BYTES)
            within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts, ends = np.repeat(starts, parts) + FIT_BYTES * within, np.repeat(ends, parts)
            ends = np.minimum(ends, starts + FIT_BYTES)
            _, first, times = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_counts=True)
            sizes = (ends - starts)[first]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            own = part.data[np.repeat(starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(own)])
            yield pa.record_batch({"word": words, "n": pa.array(times, pa.int64())})
    return run


def _count_uses(scores: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, uses, held = Pieces(scores), np.zeros(len(scores)), []

        def add():
            words = pa.Table.from_batches(held).combine_chunks()
            column = words["word"].chunk(0).cast(pa.large_binary())
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            return pieces.expected_uses(np.frombuffer(column.buffers()[2], np.uint8), bounds[:-1], bounds[1:], words["n"].to_numpy())

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.nbytes for b in held) > TRIE_BYTES:
                uses, held[:] = uses + add(), []
        if held:
            uses = uses + add()
        seen = np.flatnonzero(uses)
        yield pa.record_batch({"piece": pa.array(seen, pa.int64()), "uses": pa.array(uses[seen], pa.float64())})
    return run


def next_scores(words: DataFrame, scores: dict[bytes, float]) -> dict[bytes, float]:
    """One step of the fit over different words (``word`` binary, ``n`` long); the driver gets one sum for each piece."""
    found = words.mapInArrow(_count_uses(scores), "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.full(len(scores), PRIOR)
    uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
    return dict(zip(scores, np.log(uses / uses.sum()).tolist()))


def fitted_scores(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", steps: int = STEPS) -> dict[bytes, float]:
    """The log probability of each piece of the vocabulary, fitted to the words of all documents.

    Without any words, all pieces are equally likely.
    """
    ship_package(docs.sparkSession)
    scores = piece_scores(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    words = staged(docs.select(text).mapInArrow(_count_words(text), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "words")
    for _ in range(steps):
        scores = next_scores(words, scores)
    discard(words)
    return scores


def counted(docs: DataFrame, carry: list[str], tokenizer_dir: str | None = None, text: str = "text",
            scores: dict[bytes, float] | None = None) -> DataFrame:
    """The ``carry`` columns of each document with the numbers of its words, bytes and tokens.

    ``scores`` are those of :func:`fitted_scores`; without them, pieces count by their rank in the vocabulary.

    The three columns are ``n_words``, ``n_bytes`` and ``n_tokens``, with underscores in front
    where the documents have them. Null and empty texts have none; all rows are kept.
    """
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = [free_name(docs.columns, n) for n in ("n_words", "n_bytes", "n_tokens")]
    schema = T.StructType([docs.schema[c] for c in carry] + [T.StructField(n, T.LongType()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, pieces = to_arrow_schema(schema), Pieces(scores or piece_scores(folder))
        for part in slices(batches, text, TRIE_BYTES):
            starts, ends, owner = pretokens(part)
            _, first, word = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
            tokens = pieces.best_counts(part.data, starts[first], ends[first])[word]
            texts, sizes = part.rows.num_rows, np.diff(part.bounds)
            sums = [np.bincount(owner, x, texts).astype(np.int64) for x in (np.ones(len(starts)), ends - starts, tokens)]
            values = [sums[0], sizes, sums[2] + sizes - sums[1]]
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(part.rows.schema.get_field_index(c)) for c in carry]
                + [pa.array(v, pa.int64()) for v in values], schema=kinds)

    return docs.select(*dict.fromkeys([*carry, text])).mapInArrow(run, schema)
