"""Document quality by a convolutional network over bytes, in numpy.

A document is read in overlapping chunks that together cover all of it. Learned
filters slide over the bytes of a chunk; each keeps its highest response. The means of
these over the chunks, combined with learned weights, give the probability that the
document is good. Nothing but the text is read.

The network is fitted on a bounded, reproducible sample of labelled documents and then
sent to the tasks, which score every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candela.llm.columns import free_name
from candela.llm.textscan import slices
from candela.session import ship_package

CHUNK = 512
#: Neighbouring chunks share so many bytes, so that no place lies at an edge of all its chunks.
OVERLAP = 64
FILTER_BYTES = 8
STRIDE = 4
FILTERS = 32
#: The most labelled documents that a fit reads, and the most chunks it takes of one in an epoch.
SAMPLE_DOCS = 4000
EPOCH_CHUNKS = 4

_PLACES = range(0, CHUNK - FILTER_BYTES + 1, STRIDE)
#: The eight bits of each byte as -1 and 1, what the filters see.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def chunk_starts(length: int) -> np.ndarray:
    """Where the chunks of a text of ``length`` bytes start; the last may be filled up with zero bytes."""
    return np.arange(0, max(1, length - OVERLAP), CHUNK - OVERLAP)


def chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of chunks as rows, with zeros from where their text ends."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < ends[:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.where(inside, at, len(data))], np.uint8(0))


def windows(rows: np.ndarray) -> np.ndarray:
    """What a filter sees at each of its places: chunks x places x (bytes x bits)."""
    seen = np.lib.stride_tricks.sliding_window_view(rows, FILTER_BYTES, axis=1)[:, ::STRIDE]
    return _BITS[seen].reshape(len(rows), len(_PLACES), FILTER_BYTES * 8)


class ByteNetwork:
    """Filters, a bias for each, and the weights that combine their pooled responses."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (FILTER_BYTES * 8, FILTERS)).astype(np.float32)
        self.biases = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.1, FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each chunk, at least 0."""
        return np.maximum((windows(rows) @ self.filters).max(axis=1) + self.biases, 0)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))

    def fit(self, texts: list[bytes], labels: np.ndarray, batches: int = 600, rate: float = 0.01, batch: int = 64,
            seed: int = 0) -> ByteNetwork:
        """Adam on the log loss for at least so many batches; each epoch sees up to ``EPOCH_CHUNKS`` random chunks of each text."""
        rng = np.random.default_rng(seed)
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        places = [chunk_starts(len(t)) + end - len(t) for t, end in zip(texts, ends)]
        values = [self.filters, self.biases, self.weights, self.offset]
        moments, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        epochs = -(-batches // -(-len(texts) // batch))
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for first in range(0, len(order), batch):
                chosen = order[first:first + batch]
                taken = [rng.permutation(places[i])[:EPOCH_CHUNKS] for i in chosen]
                counts = np.array([len(t) for t in taken])
                seen = windows(chunks(data, np.concatenate(taken), np.repeat(ends[chosen], counts)))
                responses = seen @ self.filters
                best = responses.argmax(axis=1)
                top = np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.biases
                starts = np.cumsum(counts) - counts
                features = np.add.reduceat(np.maximum(top, 0), starts) / counts[:, None]
                error = (self.probability(features) - labels[chosen]).astype(np.float32) / len(chosen)
                back = np.repeat(error / counts, counts)[:, None] * self.weights * (top > 0)
                inputs = seen[np.arange(len(seen))[:, None], best]
                slopes = [np.einsum("cf,cfd->df", back, inputs), back.sum(0), features.T @ error, error.sum(keepdims=True)]
                step += 1
                for value, slope, moment, square in zip(values, slopes, moments, squares):
                    moment += 0.1 * (slope - moment)
                    square += 0.001 * (slope ** 2 - square)
                    now = rate * (1 - epoch / epochs)
                    value -= now * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self


def fitted(labelled: DataFrame, seed: int = 0, sample_docs: int = SAMPLE_DOCS) -> ByteNetwork:
    """``doc_id, text, label`` (1 good, 0 bad) -> a network, from ``sample_docs`` documents by the hash of their ids.

    Rows without a label are left out. Without any rows, the network is an untrained one.
    """
    labelled = labelled.filter("label is not null")
    # Tasks send on little more than the sample, however many of them there are.
    draws, draw = 1 << 40, F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    low_enough = draws * (1.2 * sample_docs + 100) / max(1, labelled.count())
    sample = (labelled.filter(draw < F.lit(float(low_enough))).orderBy(draw, "doc_id").limit(sample_docs)
              .select(F.coalesce("text", F.lit("")).alias("text"), "label").toPandas())
    network = ByteNetwork(seed)
    return network.fit([t.encode() for t in sample["text"]], sample["label"].to_numpy(np.float32), seed=seed) if len(sample) else network


def scored(docs: DataFrame, network: ByteNetwork, carry: list[str], text: str = "text") -> DataFrame:
    """The ``carry`` columns of each document and its ``score``, 0 to 1 (underscores in front where that name is taken).

    Null and empty texts are one chunk of zero bytes.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType([docs.schema[c] for c in carry] + [T.StructField(free_name(docs.columns, "score"), T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for part in slices(batches, text):
            lengths = np.diff(part.bounds)
            places = [chunk_starts(n) for n in lengths.tolist()]
            counts = np.array([len(p) for p in places])
            starts, ends = np.concatenate(places) + np.repeat(part.bounds[:-1], counts), np.repeat(part.bounds[1:], counts)
            pooled = np.concatenate([model.value.pooled(chunks(part.data, starts[i:i + 256], ends[i:i + 256]))
                                     for i in range(0, len(starts), 256)])
            features = np.add.reduceat(pooled, np.cumsum(counts) - counts) / counts[:, None]
            yield pa.RecordBatch.from_arrays([part.rows.column(part.rows.schema.get_field_index(c)) for c in carry]
                                             + [pa.array(model.value.probability(features), pa.float64())], schema=kinds)

    return docs.select(*dict.fromkeys([*carry, text])).mapInArrow(run, schema)
