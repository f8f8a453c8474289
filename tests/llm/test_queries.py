"""The ready-to-run text jobs and the corpus pipeline over the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F
from candela.llm import queries


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return folder, spark.read.parquet(folder + "/documents.parquet")


def test_proofs_fail_just_where_text_was_altered(spark, tables):
    folder, docs = tables
    found = queries.manifest_proofs(spark, folder).join(docs.select("doc_id", "text"), "doc_id")
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    assert not found.filter(F.col("verified") == altered).count()
    assert found.filter(~F.col("verified")).count() and found.select("root").distinct().count() == 1
