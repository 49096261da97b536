"""Classifiers by held-out accuracy; token counts, urls and vectors against exact results.  All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import quality, token_counts, toxicity, url_filter, vector_search


def text(rng, n, extra=()):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    bad = ["grumblefook", "snarkwit", "blockhead"]
    make = lambda y: text(rng, 60, [rng.choice(bad) for _ in range(5 * y)])
    labels = [i % 4 == 0 for i in range(600)]
    model = toxicity.fit([make(y) for y in labels], list(map(int, labels)))
    rows = [(i, make(i % 2)) for i in range(200)] + [(900, None), (901, ""), (901, "")]
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()]
    assert np.mean([(s >= 0.7) == bool(i % 2) for i, s in scores if i < 900]) > 0.95
    assert len(scores) == 203 and all(0 <= s < 0.7 for i, s in scores if i >= 900)
    assert toxicity.fit(["x"], [0]) is None


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)

    def make(good):
        if good:
            return text(rng, rng.randint(30, 300))
        word = text(rng, 1)
        return rng.choice([" ".join([word] * 60), text(rng, 60).replace(" ", "%%% ")])

    labels = [int(i % 3 > 0) for i in range(300)]
    model = quality.fit([make(y) for y in labels], labels)
    rows = [(i, make(i % 2), 1) for i in range(100)] + [(900, None, 1), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    left = quality.remove_poor_documents(docs, model)
    assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.collect()}
    assert np.mean([(i in kept) == bool(i % 2) for i in range(100)]) > 0.95
    assert quality.remove_poor_documents(docs, None).count() == len(rows)


def test_documents_predicted_poor_are_the_ones_removed(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "text") for i in range(11)], "doc_id long, text string")
    monkeypatch.setattr(quality, "table", lambda *_: docs)
    monkeypatch.setattr(quality, "learned_quality", lambda *_: None)
    monkeypatch.setattr(quality, "score_quality", lambda docs, model: docs.withColumn("score", docs["doc_id"] / 10))
    accepted = {r["doc_id"] for r in quality.document_quality(spark, "").where("predicted = 1").collect()}
    assert {r["doc_id"] for r in quality.remove_poor_documents(docs, None).collect()} == accepted == {7, 8, 9, 10}


def test_every_place_of_a_text_lies_in_a_chunk():
    for n in (6, 511, 512, 513, 1019, 1020, 5000):
        starts = quality.chunk_starts(n)
        seen = {p for s in starts for p in range(s, min(s + quality.CHUNK, n) - quality.WIDTH + 1)}
        assert seen == set(range(n - quality.WIDTH + 1))


def test_token_counts_match_the_tokenizer(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizers")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    rng = random.Random(3)
    parts = ["'s", "'re", "'", "r", " ", "  ", "\n", "\t", "The", "ing", "é", "ß", "12", "²", "-", "$", "<|endoftext|>", "日本", "😀", "\u0301", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(2000)] + ["a" * 3000, " " * 2000, text(rng, 3000)]
    rows = [*enumerate(texts), (9000, None)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, 512).collect()
    known = Tokenizer.from_file(path)
    want = {i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 512) and r["n_bytes"] == len((dict(rows)[r["doc_id"]] or "").encode()) for r in got)


def test_a_frequent_piece_is_merged_once(monkeypatch):
    merger = token_counts.Merger([b"t", b"h", b"th", *(b"%d" % i for i in range(10))], [(b"t", b"h")])
    monkeypatch.setattr(merger, "MAX_PIECES", 5)
    monkeypatch.setattr(merger, "MAX_STATES", 0)
    merged = []
    monkeypatch.setattr(merger, "forget", lambda: (merged.append(1), token_counts.Merger.forget(merger)))
    for i in range(100):
        number = b"%d" % i
        assert merger.counts.get(b"th") or merger.count(b"th") == 1
        assert merger.count(number) == len(number)
    assert len(merged) <= 101


def test_urls_follow_rules_then_models(spark):
    rng = random.Random(4)
    urls = [f"https://{'good' if i % 2 else 'bad'}{i}.example.{'com' if i % 2 else 'net'}/{'news' if i % 2 else 'casino'}/{rng.randrange(99)}" for i in range(200)]
    odd = ["HTTP://WWW.Example.COM/en/x?q", "no scheme", None, "", "https://bad7.example.org/casino/1", "https://good7.example.org/news/1"]
    pages = spark.createDataFrame([*enumerate(urls + odd)], "page_id long, url string")
    rules = {"com/": True, "net/": False, "example.com/en/": False}
    got = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert len(got) == 206
    assert (got[200]["host"], got[200]["path"], got[200]["rule"], got[200]["verdict"]) == ("www.example.com", "/en/x", "example.com/en/", "block")
    assert [(got[i]["host"], got[i]["path"]) for i in (201, 202, 203)] == [("", "")] * 3
    assert (got[204]["verdict"], got[205]["verdict"]) == ("block", "allow")
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(20, size=1500)] + 0.6 * rng.normal(size=(1500, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (None, [1.0] * 16)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -9
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in own] == pytest.approx([cosine[r["vec_id"]] for r in own])
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert len(found) == 150 and hits / 150 >= 0.9
