"""Mixing sources to target weights by Pareto order sampling.

A source's size is the number of words of its documents. The sources, in code
point order, get weights that repeat, and share the size of the whole corpus by
them; none gets more than ``max_copies`` times its own size, and what it can't
take goes to the others.

Every document of a source is first taken whole as often as the target allows:
those copies are certain. The rest of the target is an unequal-probability sample:
each document gets random odds u / (1 - u), u from a hash of its id, divided by
its inclusion odds, which rise with the root of its length; documents are taken in
that order while they fit into the words that are left. The document beyond them
whose length is nearest to the gap fills it, if that brings the source nearer to its
target. Random numbers depend on ids alone, so a run can be repeated.

All work is DataFrame functions. What is decided for a source fits in one row, so
documents are never sorted or shuffled as a whole: rank keys are counted in
``CELLS`` cells a source, and only the cell in which a source's sample ends is
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.columns import free_name
from candela.session import staged

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A text that is never null and differs for null and every source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``key, size`` of each source -> with ``target``, the words the mix is to take of it."""
    by_name = Window.orderBy((F.col("key") == "").asc(), F.col("key"))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
    # Sources reach their limit in the order of limit / weight. Of the level at which the
    # sources from here on would share what is left, the first that none of them is below holds.
    filled = Window.orderBy("full_at", "key")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    limit = max_copies * F.col("size")
    return (weighted.withColumn("full_at", limit / F.col("weight"))
            .withColumn("left", F.sum("size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            .withColumn("sharing", F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("level", F.col("left") / F.col("sharing"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "key", "level"))).over(everywhere)["level"])
            .select("key", "size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))
                    .cast("double").alias("target")))


def rank_key(doc_id: Column, size: Column, mean_size: Column, seed: int) -> Column:
    """Random odds by inclusion odds, brought to 0 to 1 in the same order; 1 for documents without words."""
    u = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    q = u / (1 - u) / F.sqrt(size / mean_size)
    return F.when(size > 0, q / (1 + q)).otherwise(F.lit(1.0))


def mixing_plan(sized: DataFrame, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``key, doc_id, size`` of all documents -> one row for each source.

    ``copies`` of each document are certain; one more goes to those whose rank key is
    at most ``last_key``, and to the one whose rank key is ``fill_key``.
    """
    totals = sized.groupBy("key").agg(F.sum("size").alias("size"), F.avg("size").alias("mean_size"))
    totals = staged(totals.coalesce(1), "source_sizes")
    shares = targets(totals.select("key", "size"), weights, max_copies)
    copies = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-9)).otherwise(0)
    shares = (shares.join(totals.select("key", "mean_size"), "key").withColumn("copies", copies.cast("int"))
              .withColumn("rest", F.col("target") - F.col("copies") * F.col("size"))
              .withColumnRenamed("size", "source_size"))
    shares = staged(shares.coalesce(1), "source_shares")
    ranked = sized.join(shares, "key").withColumn(
        "rank", rank_key(F.col("doc_id"), F.col("size"), F.col("mean_size"), seed))
    ranked = ranked.withColumn("cell", F.floor(F.col("rank") * CELLS))
    cells = ranked.groupBy("key", "cell").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("key").orderBy("cell")
    cells = cells.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    ends = (cells.filter(F.col("before") < F.col("rest")).groupBy("key")
            .agg(F.max(F.struct("cell", "before")).alias("end"))
            .select("key", F.col("end.cell").alias("end_cell"), F.col("end.before").alias("before")))
    ends = staged(ends.coalesce(1), "source_ends")
    last = ranked.join(ends, "key").filter(F.col("cell") == F.col("end_cell"))
    in_order = Window.partitionBy("key").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("upto", F.col("before") + F.sum("size").over(in_order))
    fits = F.col("upto") <= F.col("rest")
    # A cell of which nothing fits still takes all cells before it.
    last = staged(last.groupBy("key").agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("end_cell") / CELLS - 1e-12).alias("last_key"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before"))).alias("gap"))
        .coalesce(1), "source_last")
    miss = F.abs(F.col("size") - F.col("gap"))
    fill = (ranked.join(last, "key").filter((F.col("rank") > F.col("last_key")) & (miss < F.col("gap")))
            .groupBy("key").agg(F.min(F.struct(miss.alias("miss"), "rank"))["rank"].alias("fill_key")))
    return staged(shares.join(last, "key", "left").join(fill, "key", "left").select(
        "key", "source_size", "mean_size", "target", "copies",
        F.coalesce("last_key", F.lit(-1.0)).alias("last_key"),
        F.coalesce("fill_key", F.lit(-1.0)).alias("fill_key")).coalesce(1), "mixing_plan")


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
          doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """All documents with a struct column ``mix``: size, source_size, target, copies.

    ``copies`` says how often the mix takes a document, 0 to ``max_copies``. Null texts
    have size 0, null sources are one source, the last. Rows that share an id are taken
    alike. The struct is the last column; it gets underscores in front of its name
    where the documents have a column ``mix``.
    """
    key, size, name = (free_name(docs.columns, n) for n in ("mix_key", "mix_size", "mix"))
    sized = docs.select(source_key(F.col(f"`{source}`")).alias("key"), F.col(f"`{doc_id}`").alias("doc_id"),
                        n_words(F.col(f"`{text}`")).alias("size"))
    plan = mixing_plan(staged(sized, "document_sizes"), weights, max_copies, seed)
    plan = plan.select(F.col("key").alias(key), F.struct(*plan.columns[1:]).alias(name))
    with_size = (docs.withColumn(key, source_key(F.col(f"`{source}`")))
                 .withColumn(size, n_words(F.col(f"`{text}`"))))
    m, s = F.col(name), F.col(size)
    rank = rank_key(F.col(f"`{doc_id}`"), s, m.mean_size, seed)
    copies = m.copies + ((rank <= m.last_key) | (rank == m.fill_key)).cast("int")
    return with_size.join(plan, key).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(s.alias("size"), m.source_size.alias("source_size"), m.target.alias("target"),
                 copies.alias("copies")).alias(name))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they were."""
    found = mixed(docs, **settings)
    copy = free_name(found.columns, "copy")
    copies = F.array_repeat(F.lit(True), F.col(found.columns[-1]).copies)
    return found.withColumn(copy, F.explode(copies)).select(*[F.col(f"`{c}`") for c in docs.columns])
