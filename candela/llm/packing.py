"""Packing tokenised documents into sequences of a fixed length with minimum bin slack.

A document's token ids, closed by an end id, are cut into full windows and a rest.
Full windows are sequences of their own. The rests are packed whole: as long as any
are left, the multiset of remaining lengths that fills a window best is searched for,
by a subset-sum dynamic program over bitsets, and used as often as the counts allow.

The search works on the counts of each length, which are fewer than the window has
tokens, however many documents there are. Spark then numbers the rests of each
length and reads their places off the plan.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candela.llm.columns import free_name
from candela.session import ship_package, staged

WINDOW = 1024
END_ID = 0
#: Rests of one length are numbered in so many groups, so that a frequent length is spread.
GROUPS = 256
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_END_OF_TEXT = "<|endoftext|>"


def byte_bpe(folder: str):
    """The byte-level BPE tokenizer of 50,257 ids in the folder, through its rank file.

    Gives the ids that ``byte_bpe_50k.json`` gives, several times faster; the text
    of its special token is read as that token.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={_END_OF_TEXT: len(ranks)})


class Fill(NamedTuple):
    """``times`` sequences that each hold ``counts[length]`` rests of each length."""

    counts: dict[int, int]
    times: int


def best_fill(counts: dict[int, int], window: int) -> dict[int, int]:
    """The multiset of lengths, within their counts, whose sum is nearest to the window from below.

    It holds the longest length at least once, so that long rests don't stay to the end.
    """
    longest = max(counts)
    reach, steps = 1 << longest, []
    full, mask = 1 << window, (2 << window) - 1
    for length in sorted(counts, reverse=True):
        free = min(counts[length] - (length == longest), (window - longest) // length)
        size = 1
        while free > 0 and not reach & full:
            size = min(size, free)
            steps.append((reach, length, size))
            reach |= reach << length * size & mask
            free -= size
            size *= 2
        if reach & full:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for before, length, size in reversed(steps):
        if not before >> total & 1:
            total -= length * size
            chosen[length] = chosen.get(length, 0) + size
    return chosen


def fills(counts: dict[int, int], window: int = WINDOW) -> list[Fill]:
    """Sequences for all rests, given how many there are of each length."""
    left, out = {length: n for length, n in counts.items() if n}, []
    while left:
        chosen = best_fill(left, window)
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        out.append(Fill(chosen, times))
    return out


def cut(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, doc_id: str = "doc_id",
        text: str = "text", carry: list[str] = ()) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, doc_tokens, ids, and the ``carry`` columns.

    ``ids`` are little-endian unsigned 32-bit token ids. A null text has the end id alone.
    """
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    carry = [c for c in carry if c not in (doc_id, text)]
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()), *[docs.schema[c] for c in carry]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, encoder = to_arrow_schema(schema), byte_bpe(folder)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, starts, lengths, tokens, ids = [], [], [], [], []
                for row, value in enumerate(part.column(1).to_pylist()):
                    own = encoder.encode(value, allowed_special="all") if value else []
                    own.append(END_ID)
                    data = np.array(own, "<u4").tobytes()
                    for start in range(0, len(own), window):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(min(window, len(own) - start))
                        tokens.append(len(own))
                        ids.append(data[4 * start:4 * (start + window)])
                pieces = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pieces.column(0), *[pa.array(x, kind) for x, kind in zip((starts, lengths, tokens, ids), kinds.types[1:])],
                     *[pieces.column(2 + i) for i in range(len(carry))]], schema=kinds)

    return docs.select(doc_id, text, *carry).mapInArrow(run, schema)


def packed(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pieces (doc_id, start, length and any other columns) with their ``sequence_id`` and ``offset``.

    Each piece lies whole in one sequence; a sequence's pieces follow each other from
    offset 0. Works for any ids, repeated ones too, and for an empty table. The two new
    names get underscores in front where the pieces have them.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = staged(pieces, "pieces")
    sequence, offset = free_name(pieces.columns, "sequence_id"), free_name(pieces.columns, "offset")
    group, number, place = (free_name(pieces.columns, n) for n in ("rest_group", "rest_number", "rest_place"))
    rests = pieces.filter(F.col("length") < window).withColumn(
        group, F.pmod(F.xxhash64("doc_id", "start"), F.lit(GROUPS)).cast("int"))
    sizes = rests.groupBy("length", group).agg(F.count("*").alias("n")).toPandas()  # at most window * GROUPS rows
    counted = np.zeros((window, GROUPS), np.int64)
    counted[sizes["length"], sizes[group]] = sizes["n"]
    before = np.cumsum(counted, axis=1) - counted
    plan = fills({length: int(n) for length, n in enumerate(counted.sum(axis=1)) if n}, window)

    # For each length, in the order of the plan: from which number on a fill takes its rests.
    rows, taken, sequences = [], np.zeros(window, np.int64), 0
    for fill in plan:
        at = 0
        for length, n in fill.counts.items():
            rows.append((length, taken[length], sequences, n, at))
            taken[length] += n * fill.times
            at += length * n
        sequences += fill.times
    lengths, firsts, first_sequences, per_sequence, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    wide = np.int64(1) << 50
    keys = lengths * wide + firsts

    @F.pandas_udf("sequence long, offset long")
    def place_of(length: pd.Series, groups: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        length, numbers = length.to_numpy(), before[length, groups] + numbers.to_numpy()
        at = np.searchsorted(keys, length * wide + numbers, side="right") - 1
        row, copy = np.divmod(numbers - firsts[at], per_sequence[at])
        return pd.DataFrame({"sequence": first_sequences[at] + row, "offset": offsets[at] + copy * length})

    in_group = Window.partitionBy("length", group).orderBy("doc_id", "start")
    others = [F.col(f"`{c}`") for c in pieces.columns]
    placed = (rests.withColumn(number, F.row_number().over(in_group) - 1)
              .withColumn(place, place_of("length", group, number))
              .select(*others, F.col(place).sequence.alias(sequence), F.col(place).offset.alias(offset)))
    full = pieces.filter(F.col("length") == window).select(
        *others, (F.monotonically_increasing_id() + F.lit(sequences)).alias(sequence), F.lit(0).cast("long").alias(offset))
    return placed.unionByName(full)
