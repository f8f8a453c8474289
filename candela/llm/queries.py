"""Ready-to-run jobs over the text tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and returns its
result with one row per document, piece or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.jobs import read_table
from candela.llm import (byte_classifier, centroid_clustering, dataset_manifest, fingerprint_index, license_scan, mixing,
                         near_duplicates, packing, quality_rules, sharding, token_counts, vector_search)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, log perplexity and whether the quality rules keep it."""
    found = quality_rules.judged(read_table(spark, tables_dir, "documents"), ["doc_id"])
    q = F.col(found.columns[-1])
    return found.select("doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                            "n_repeat_words", "base_failed", "kept",
                                                            "log_perplexity")])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = mixing.mixed(docs)
    m = F.col(found.columns[-1])
    return found.select("doc_id", m.size.alias("size"), m.source_size.alias("source_size"),
                        m.target.alias("target"), (m.copies * m.size).alias("taken"), m.copies.alias("copies"))


def shard_assignment(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and place of each document after a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffled(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of at most 1,024 tokens."""
    pieces = packing.cut(read_table(spark, tables_dir, "documents"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(pieces)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, how often and where."""
    docs = read_table(spark, tables_dir, "documents")
    return license_scan.license_summary(license_scan.license_spans(docs))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of words, bytes and unigram tokens of each document."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.counted(docs, ["doc_id"], scores=token_counts.fitted_scores(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches, by inner product, of each vector whose id ``every`` divides."""
    table = read_table(spark, tables_dir, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = table.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.nearest(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.duplicate_classes(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The probability that each document is good, learned from the labels of three quarters of the ids."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = docs.select("doc_id", "text").join(
        labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")), "doc_id")
    found = byte_classifier.scored(docs.select("doc_id", "text"), byte_classifier.fitted(labelled), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, tables_dir: str, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster of each vector, its squared distance from the centroid, and how tight the clusters are."""
    return centroid_clustering.clustered(read_table(spark, tables_dir, "embeddings"), clusters, rounds).withColumnRenamed("id", "vec_id")


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest id that a chain of similar ones leads to."""
    found = fingerprint_index.similar_components(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digests that prove each document's part in the dataset, tried on texts of which a fifth were altered.

    An altered text has its capital letters A to Z lower-cased; the proof must fail just where that changes it.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = dataset_manifest.leaf_digest(*[F.col(c) for c in fields[:-1]], F.translate("text", capitals, capitals.lower()))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = dataset_manifest.manifest(docs.withColumn("altered", F.when(chosen, altered)), fields, carry=["altered"])
    root = dataset_manifest.folded(F.coalesce("row.altered", "leaf"), F.col("path"))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                        dataset_manifest.proof_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root")
                        ).withColumn("verified", F.col("folded_root") == F.col("root"))
