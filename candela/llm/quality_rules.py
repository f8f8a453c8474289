"""Quality rules for documents: counts of words, lines and symbols, and n-gram perplexity.

A document fails on its own when it has under ``MIN_WORDS`` words or when over
half of its words lie in three-word windows that it repeats. The others are
scored by a language model counted over all documents: a modified Kneser-Ney
model (:mod:`candela.llm.kneser_ney`) over 4-grams of 64 symbol classes. Prose
that is unlike the rest of its language has a high perplexity, filler that
repeats common fragments a low one. Each language gets its own band, set from
the quartiles of its documents, and a document outside of it is rejected.

Every document is counted; what the tasks send grows with the corpus, while the
merged model has at most 64**4 n-grams (about 270 MB, in practice a few MB), so
it can be handed to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candela.llm.columns import free_name
from candela.llm.kneser_ney import BITS, KneserNey
from candela.llm.textscan import NON_SPACE, Slice, owners, mixed, shingles, slices, span_hashes, spans, words
from candela.session import discard, ship_package, staged

ORDER = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How far a language's band reaches below and above its quartiles, in quartile distances. On labelled documents,
#: a narrower band rejects about as many more good ones as bad ones.
BAND_BELOW = 2.5
BAND_ABOVE = 2.25
#: The least distance of the band's ends from the quartiles, in log perplexity.
LEAST_MARGIN = 0.05

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NO_NEWLINE = np.arange(256) != 0x0A
_CODE_POINT_START = (np.arange(256) & 0xC0) != 0x80

METRICS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("log_perplexity", T.DoubleType())])


def _symbol_classes() -> np.ndarray:
    """The symbol class, 0 to 63, of each byte: letters by case, digits, spaces, punctuation, others."""
    table = np.full(256, 56)
    table[list(range(0x61, 0x7B))] = range(1, 27)
    table[list(range(0x41, 0x5B))] = range(27, 53)
    table[list(b" \t\r\f\v")] = 0
    table[0x0A] = 53
    table[list(b"0123456789")] = 54
    table[list(b".,;:'\"()-?")] = 55
    table[0x80:] = 57 + np.arange(128) % 7
    return table.astype(np.int32)


_CLASSES = _symbol_classes()


def text_grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text and their bounds by text; a text under ``ORDER`` bytes has none."""
    classes = _CLASSES[part.data]
    n = max(0, len(classes) - ORDER + 1)
    grams = np.zeros(n, np.int32)
    for j in range(ORDER):
        grams = (grams << BITS) | classes[j:j + n]
    owner = owners(part.bounds)
    within = owner[:n] == owner[ORDER - 1:]
    return grams[within], np.concatenate([[0], np.cumsum(np.maximum(np.diff(part.bounds) - ORDER + 1, 0))])


def by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each pair of neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])[bounds])


def _count_grams(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS * ORDER, np.uint32)
        for part in slices(batches, text):
            np.add.at(counts, text_grams(part)[0], np.uint32(1))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"gram": pa.array(seen, pa.int64()), "n": pa.array(counts[seen], pa.int64())})
    return run


def language_model(docs: DataFrame, text: str = "text") -> KneserNey:
    """The model of all texts: tasks count their own, Spark adds the counts up."""
    counted = docs.select(text).mapInArrow(_count_grams(text), "gram long, n long")
    table = counted.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return KneserNey(table["gram"].to_numpy(), table["n"].to_numpy(), ORDER)


def distinct_by_text(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def text_metrics(part: Slice, model: KneserNey) -> dict[str, np.ndarray]:
    """The measures of each text of a slice, by name."""
    texts = part.rows.num_rows
    found = words(part)
    line_starts, line_ends = spans(part.data, part.bounds, _NO_NEWLINE)
    in_words = np.concatenate([[0], np.cumsum(NON_SPACE[part.data])])
    full = in_words[line_ends] > in_words[line_starts]
    lines = span_hashes(part.data, line_starts[full], line_ends[full])
    line_owner = np.searchsorted(part.bounds, line_starts[full], side="right") - 1
    windows, bounds = shingles(found.hashes, found.bounds, 3)
    owner = owners(bounds)
    _, inverse, counts = np.unique(windows ^ mixed(owner.astype(np.uint64) + np.uint64(1)),
                                   return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[inverse] > 1)
    again += found.bounds[owner[again]] - bounds[owner[again]]
    repeated = np.zeros(len(found.starts), np.int64)
    for j in range(3):
        repeated[again + j] = 1
    grams, gram_bounds = text_grams(part)
    n = np.diff(gram_bounds)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": by_text(NON_SPACE[part.data] & _CODE_POINT_START[part.data], part.bounds),
        "n_symbols": by_text(_SYMBOLS[part.data], part.bounds),
        "n_dup_lines": np.bincount(line_owner, minlength=texts) - distinct_by_text(lines, line_owner, texts),
        "n_repeat_words": by_text(repeated, found.bounds),
        "log_perplexity": np.where(n > 0, -by_text(model.log_prob(grams), gram_bounds) / np.maximum(n, 1), np.nan),
    }


def measures(model: Broadcast):
    """A column function: the measures (``METRICS``) of each text. Only the text goes to Python, and only they come back.

    Null texts count as empty. ``log_perplexity`` is null for texts under four bytes.
    """
    kinds = to_arrow_schema(T.StructType([T.StructField("m", METRICS)])).field(0).type

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [text_metrics(part, model.value) for part in slices([pa.record_batch({"text": column})], "text")]
            yield pa.concat_arrays([pa.StructArray.from_arrays(
                [pa.array(own[f.name], f.type, from_pandas=True) for f in kinds], fields=list(kinds)) for own in found]
                or [pa.array([], kinds)])

    run.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not evaluated again for each use of a measure.
    return F.arrow_udf(run, METRICS).asNondeterministic()


def judged(docs: DataFrame, carry: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``carry`` columns of all documents with a struct column of measures and verdicts.

    The struct, the last column, is named ``quality`` (with underscores in front where
    the documents have that name). It holds ``METRICS`` and the booleans
    ``base_failed`` and ``kept``. A null language is a language of its own. Documents
    that share an id are judged one by one; an empty table gives an empty result.
    """
    name = free_name(docs.columns, "quality")
    kept_columns = [F.col(f"`{c}`") for c in dict.fromkeys([*carry, lang])]
    ship_package(docs.sparkSession)
    measure = measures(docs.sparkSession.sparkContext.broadcast(language_model(docs, text)))(F.col(f"`{text}`")).alias(name)
    wide = text in carry  # then the texts are measured again, rather than stored with their measures
    scored = staged(docs.select(*([F.col(f"`{lang}`")] if wide else kept_columns), measure), "quality")
    m = F.col(name)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    key = free_name(docs.columns, "language")
    language = F.coalesce(F.concat(F.lit("="), F.col(f"`{lang}`")), F.lit(""))
    low, high = free_name(docs.columns, "band_low"), free_name(docs.columns, "band_high")
    quartiles = (scored.filter(~failed).groupBy(language.alias(key))
                 .agg(F.percentile_approx(m.log_perplexity, [0.25, 0.75], 10000).alias("q")))
    below, above = (F.greatest(width * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_MARGIN)) for width in (BAND_BELOW, BAND_ABOVE))
    # Staged, so that Spark knows how small the table is when it chooses the join.
    bands = staged(quartiles.select(key, (F.col("q")[0] - below).alias(low), (F.col("q")[1] + above).alias(high))
                   .coalesce(1), "bands")
    inside = F.coalesce(m.log_perplexity.between(F.col(low), F.col(high)), F.lit(False))
    verdict = m.withField("base_failed", failed).withField("kept", ~failed & inside)
    if wide:
        discard(scored)
        scored = docs.select(*kept_columns, measure)
    return scored.withColumn(key, language).join(bands, key, "left").select(*[F.col(f"`{c}`") for c in carry], verdict.alias(name))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass, with their columns as they were."""
    found = judged(docs, docs.columns, text, lang)
    return found.filter(F.col(found.columns[-1]).kept).select(*[F.col(f"`{c}`") for c in docs.columns])
