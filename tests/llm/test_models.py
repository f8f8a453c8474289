"""The classifier by held-out accuracy, and vector search against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import byte_classifier, vector_search


def test_classifier_tells_held_out_filler_from_prose(spark):
    rng = random.Random(1)
    words = ["the", "river", "was", "calm", "and", "people", "walked", "home", "late"]
    rows = []
    for i in range(300):  # made-up documents: plain sentences, and the same words with symbols between them
        text = " ".join(rng.choice(words) for _ in range(rng.randint(20, 300)))
        rows.append((i, text if i % 3 else text.replace(" ", " | "), int(i % 3 > 0)))
    rows += [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    network = byte_classifier.fitted(docs.filter("doc_id % 4 <> 2"))
    found = {r.doc_id: r.score for r in byte_classifier.scored(docs, network, ["doc_id"]).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    held_out = [(found[i] >= 0.7) == bool(label) for i, _, label in rows if i % 4 == 2 and label is not None]
    assert np.mean(held_out) > 0.95
    assert byte_classifier.scored(docs.limit(0), network, ["doc_id"]).count() == 0


def test_chunks_cover_every_byte():
    for length in (0, 1, 511, 512, 513, 960, 961, 5000):
        covered = np.zeros(length, bool)
        for start in byte_classifier.chunk_starts(length):
            covered[start:start + byte_classifier.CHUNK] = True
        assert covered.all()


@pytest.mark.parametrize("count", [3, 400])
def test_nearest_vectors_match_all_products(spark, count):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1, 8).round(1).tolist()) for i in range(count)]
    rows += [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (1003, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = (table.filter(vector_search.usable(F.col("embedding")))
               .select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector")))
    found = vector_search.nearest(vectors.filter("vec_id % 10 = 0"), vectors, 5).collect()
    exact = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if i < 1000 or i == 1003}
    expected = set()
    for q in (i for i in exact if i % 10 == 0):
        best = sorted(((-int(exact[q] @ v), i) for i, v in exact.items() if i != q))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_top_of_a_block_with_many_equal_vectors_and_ids():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (3000, 6))
    vectors[rng.random(3000) < 0.4] = 3
    ids = rng.integers(0, 2500, 3000)
    queries, query_ids = vectors[:250], ids[:250]
    q, v, scores = vector_search.block_top(queries, query_ids, vectors, ids, 5)
    for i in range(len(queries)):
        products = vectors @ queries[i]
        wanted = sorted((-products[j], ids[j]) for j in range(3000) if ids[j] != query_ids[i])[:5]
        assert [(-s, ids[j]) for s, j in zip(scores[q == i], v[q == i])] == wanted
