"""The url models against the same chances in plain Python.  All urls are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest

from verdant.llm import url_filter


def chance(seen, context, byte):
    """Witten-Bell: ``seen`` counts, per context, the bytes that followed it."""
    shorter = chance(seen, context[1:], byte) if context else 1 / 256
    after = seen[context]
    return (after[byte] + len(after) * shorter) / (after.total() + len(after)) if after else shorter


def brute_ratio(accepted, rejected, url):
    """The mean log ratio of a url's bytes."""
    models = []
    for urls in (accepted, rejected):
        seen = defaultdict(Counter)
        for text in urls:
            data = bytes(7) + text.encode()
            for i in range(7, len(data)):
                for size in range(8):
                    seen[data[i - size : i]][data[i]] += 1
        models.append(seen)
    data = bytes(7) + url.encode()
    ratios = [math.log(chance(models[0], data[i - 7 : i], data[i]) / chance(models[1], data[i - 7 : i], data[i])) for i in range(7, len(data))]
    return sum(ratios) / len(ratios)


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(11)
    made = lambda: f"http://{rng.choice(['a', 'bé', 'news'])}.example/{rng.randrange(300)}?{rng.choice(['id', 'ref'])}={rng.choice('xyz')}"
    rows = [(made(), i % 2 == 0) for i in range(60)]
    rows += [(f"{made()}&session_9=1", False) for _ in range(20)] + [(f"{made()}&session_4=1", True) for _ in range(20)]
    return rows + [("http://a.example/7?id=x&session_9=1", None), ("http://a.example/7?id=x&session_4=1", None), ("\x00é" * 3000, None), ("", None), (None, None)]


def test_scores_equal_plain_python(spark, urls, monkeypatch):
    monkeypatch.setattr(url_filter, "COMMON", 50)  # so that both joins have work
    df = spark.createDataFrame(urls, "url string, accepted boolean").selectExpr("*", "1 as gram", "2 as _row", "'kept' as n")
    got = url_filter.compare_models(df).collect()
    assert len(got) == len(urls) and {r["n"] for r in got} == {"kept"}
    accepted, rejected = ([u for u, a in urls if a is kind] for kind in (True, False))
    for r in got:
        want = brute_ratio(accepted, rejected, r["url"]) if r["url"] else 0.0
        assert r["score"] == pytest.approx(want, abs=2e-6)


def test_one_digit_of_a_parameter_can_decide(spark, urls):
    rows = spark.createDataFrame(urls, "url string, accepted boolean")
    got = {r["url"]: r["likely"] for r in url_filter.compare_models(rows).where("accepted is null").collect()}
    assert got["http://a.example/7?id=x&session_4=1"] and not got["http://a.example/7?id=x&session_9=1"]


def test_models_grow_with_the_urls(spark):
    sizes = []
    for n in (100, 1000):
        df = spark.range(n).selectExpr("id % 4 as kind", "concat('http://example/', md5(string(id))) as url")
        sizes.append(url_filter.gram_ratios(df).count())
    assert sizes[1] > 5 * sizes[0]
