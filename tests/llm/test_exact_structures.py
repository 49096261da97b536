"""Clusters and repeated bytes against plain Python versions."""

import hashlib
import math
import random
from collections import Counter

from verdant.llm import centroid_clusters, repeated_bytes


def _plain_clusters(rows, k, rounds, size):
    x = {i: [math.floor(1024 * v) for v in vec] for i, vec in rows if vec is not None and len(vec) == size and all(v is not None and math.isfinite(v) for v in vec)}
    order = sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [x[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [x[i] for i, (_, m) in found.items() if m == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (n, d) for i, (d, n) in assign().items()}, centroids


def test_clusters_equal_a_full_search(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 1.0) * (1 + j % 3) for j in range(64)]) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [math.nan] * 64), (2005, [math.inf] * 64), (2006, [0.0] * 64)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = centroid_clusters.cluster(df, "vec_id", "embedding")
    expected, plain = _plain_clusters(rows, 8, 10, 64)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids == plain


def test_clusters_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (None, [2.0] * 64)], "vec_id long, embedding array<float>")
    found, centroids = centroid_clusters.cluster(df, "vec_id", "embedding")
    assert len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}
    assert centroid_clusters.cluster(df.limit(0), "vec_id", "embedding")[0].count() == 0


def _plain_cut(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[j : j + length] for d in data.values() for j in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for j in range(len(d) - length + 1):
            if seen[d[j : j + length]] > 1:
                gone[j : j + length] = [True] * length
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_repeated_bytes_equal_a_plain_search(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, other = text(90), text(60)
    texts = [text(200) + shared + text(rng.randrange(50)) for _ in range(12)] + [shared[20:] + text(40) + other + shared[:70] for _ in range(5)]
    texts += [None, "", "short", "a" * 300, "ab" * 150, other[:49], texts[0], texts[0], text(40_000) + other + text(500)]
    for length in (50, 64):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r["doc_id"]: r for r in repeated_bytes.cut_repeats(df, "doc_id", length).collect()}
        for i, (size, gone, spans, rest) in _plain_cut(list(enumerate(texts)), length).items():
            r = found[i]
            assert (r["n_bytes"], sum(s["end"] - s["begin"] for s in r["removed"]), len(r["removed"]), bytes(r["remaining"])) == (size, gone, spans, rest), i


def test_remove_repeats_keeps_rows_and_columns(spark):
    long = "0123456789" * 3 + "abc"
    df = spark.createDataFrame([(None, long, 1), (None, long, 2), (3, None, 3), (4, "", 4)], "doc_id long, text string, removed int")
    out = repeated_bytes.remove_repeats(df, 33)
    assert out.columns == df.columns
    assert sorted((r["removed"], r["text"]) for r in out.collect()) == [(1, ""), (2, ""), (3, ""), (4, "")]
    assert repeated_bytes.remove_repeats(df.limit(0), 33).count() == 0
