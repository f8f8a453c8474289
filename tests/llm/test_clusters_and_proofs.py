"""Clustering, fingerprints and the dataset manifest against plain Python versions, on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from candela.llm import centroid_clustering, dataset_manifest, fingerprint_index

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, leaf string, tree string, file string, low int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(vectors, clusters, rounds):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    centroids = [points[i] for i in sorted(points, key=lambda i: sha(f"1:{i}"))[:clusters]]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for n in range(len(centroids)):
            members = [points[i] for i in points if own[i] == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    found = {i: nearest(p) for i, p in points.items()}
    return {i: (n, d, sum(e for e, m in found.values() if m == n), sum(e for e, _ in found.values()),
                sha(",".join(map(str, centroids[n])))) for i, (d, n) in found.items()}


@pytest.mark.parametrize("count", [300, 7, 0])
def test_clusters_match_a_plain_version(spark, count):
    rng = random.Random(count)
    vectors = [(i, [rng.uniform(-3, 3) for _ in range(64)]) for i in range(count)]
    vectors += [(1000 + i, list(v)) for i, v in vectors[:20]]  # equal vectors
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] * 64), (2005, [None] * 64)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("taken"))
    found = {r[0]: tuple(r[1:]) for r in centroid_clustering.clustered(table.repartition(3)).collect()}
    assert found == plain_clusters(vectors, 16, 3)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-500, 500, (20, 64)), rng.integers(-500, 500, (9, 64))
    planes = [centroid_clustering.bit_planes(x, 10) for x in (a, b)]
    assert (centroid_clustering.dot_products(planes[0][:, None], planes[1][None]) == a @ b.T).all()
    assert (centroid_clustering.component_sums(planes[0]) == a.sum(axis=0)).all()


def test_components_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(ValueError, match="too large"):
        centroid_clustering.clustered(spark.createDataFrame([(1, [1e12] * 64)], "vec_id long, embedding array<double>"))


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes, distance):
    """The smallest index that each code is connected with, by a search over all pairs."""
    root = list(range(len(codes)))
    for start in range(len(codes)):
        stack = [start] if root[start] == start else []
        while stack:
            at = stack.pop()
            for other, code in enumerate(codes):
                if root[other] > start and (codes[at] ^ code).bit_count() <= distance:
                    root[other] = start
                    stack.append(other)
    return root


def test_links_in_cells_connect_what_all_pairs_connect():
    rng = random.Random(5)
    for clustered in (False, True):
        cells = [[rng.getrandbits(64) for _ in range(rng.choice([1, 2, 9, 70, 300]))] for _ in range(12)]
        if clustered:
            cells = [list({c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6))) for c in own[:3] for _ in range(90)}) for own in cells]
        a, b = fingerprint_index.near_links(np.array(sum(cells, []), np.uint64), np.cumsum([0, *map(len, cells)]))
        forest = fingerprint_index.Forest(sum(map(len, cells)))
        forest.link(a, b)
        first = 0
        for own in cells:
            found = forest.roots(np.arange(first, first + len(own))) - first
            assert len(a) < len(forest.parent)
            expected = plain_components(own, 4)
            assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))
            first += len(own)


@pytest.mark.parametrize("cell_rows", [1 << 16, 8])
def test_fingerprint_components_match_all_pairs(spark, monkeypatch, cell_rows):
    rng = random.Random(11)
    letters = ["ka", "LO", "mi", "tur", "né", "sa", "vor", "den", "x1"]
    texts = [" ".join(rng.choice(letters) + rng.choice(letters) for _ in range(rng.choice([3, 30, 200]))) for _ in range(60)]
    texts += [t.replace(" ", "\n ", 1) for t in texts[:9]] + [t + " more" for t in texts[:40]] + [None, "", " \t", "one", "a b c d", "word " * 5000]
    rows = [(i, t, "en", "a", 0, None, None, None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], DOCUMENTS)
    cells = fingerprint_index.in_cells
    monkeypatch.setattr(fingerprint_index, "in_cells", lambda marks: cells(marks, cell_rows))
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in fingerprint_index.similar_components(docs).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert found == dict(enumerate(zip(codes, plain_components(codes, 4))))
    assert not fingerprint_index.similar_components(docs.limit(0)).count()


def plain_tree(digests):
    """The root over some digests, and for each the siblings before and after it on every level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for n, own in enumerate(members):
            run = n // 16 * 16
            for i in own:
                paths[i].append(("".join(digests[run:n]), "".join(digests[n + 1:run + 16])))
        members = [sum(members[i:i + 16], []) for i in range(0, len(members), 16)]
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], paths


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 1, None: 17, "": 16, "é": 2}, {"a": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}, {}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009, None if i % 5 == 0 else f"Té {i}", "en", source, i if i % 3 else None, "x", "y", "z", 0)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    fields = ["doc_id", "text", "n_chars"]
    found = dataset_manifest.manifest(docs.repartition(4), fields, carry=["leaf", "low"])
    found = found.withColumn("again", dataset_manifest.folded(F.col("leaf"), F.col("path")))
    found = found.withColumn("proof", dataset_manifest.proof_digest(F.col("path"))).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[4])))
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: plain_tree([leaf(r) for r in own[s]]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources]) if sources else (None, [])
    expected = {r[0]: (leaf(r), trees[s][0], root, [*trees[s][1][i], *upper[n]])
                for n, s in enumerate(sources) for i, r in enumerate(own[s])}
    assert {r.id: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found} == expected
    assert all(r.again == root and r.proof == sha("".join(a + b for a, b in r.path)) and r.row.leaf == "x" for r in found)
