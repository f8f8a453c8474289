"""Whole batches of texts as byte arrays: word positions, word hashes, word shingles.

Python tasks get texts as Arrow batches. The functions here work on the UTF-8
bytes of many texts at once with numpy, so no text is looped over in Python.
A batch is cut into slices of about ``SLICE_BYTES``; a longer text is a slice of
its own, never cut. Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

# Odd factor of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_WHITESPACE = [0x20, *range(0x09, 0x0E)]


def _byte_set(members) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Bytes that are not ASCII white space.
NON_SPACE = ~_byte_set(_WHITESPACE)


class Slice(NamedTuple):
    """Some rows of a batch with the bytes of their texts; text i is data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Each batch in slices of consecutive rows with about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
        _, offsets, values = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        values = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            yield Slice(batch.slice(first, last - first), values[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from distinct ones (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = {factor: np.ones(1, np.uint64) for factor in (_BASE, _INVERSE)}


def _power(factor: int, n: int) -> np.ndarray:
    """The first n powers of factor; kept between calls up to a slice's length."""
    known = _powers[factor]
    if len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) == SLICE_BYTES + 1:
            _powers[factor] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans wherever they lie."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def spans(data: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of member bytes; runs end with their text."""
    inside = members[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


class Words(NamedTuple):
    """Words of a slice; those of text i have the indexes bounds[i] to bounds[i + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(part: Slice, members: np.ndarray = NON_SPACE) -> Words:
    starts, ends = spans(part.data, part.bounds, members)
    return Words(starts, ends, span_hashes(part.data, starts, ends), np.searchsorted(starts, part.bounds))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and their bounds by text.

    A text with fewer words, but at least one, has one shingle of all its words.
    Shingle j of a text starts at its word j.
    """
    counts = np.diff(bounds)
    n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(n)])
    owner = owners(out)
    at = np.arange(out[-1]) - out[owner] + bounds[owner]
    last = bounds[owner + 1]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for j in range(width):
        total = total * np.uint64(_BASE) + np.where(at + j < last, padded[at + j], np.uint64(0))
    return mixed(total), out


def list_column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, type=kind))
