"""Gradient descent, split and evaluation against brute-force Python versions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from verdant.operators import evaluation, learned
from verdant.operators.sgd import fit_grid, fit_sgd
from verdant.plans import reports, training
from verdant.schema import GRID_FRACTIONS, GRID_ITERATIONS, GRID_STEPS


def _u(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2.0**32


def _brute_sgd(rows, dim, iterations, step, fraction, seed=42):
    w = np.zeros(dim)
    updates = 0
    for t in range(1, iterations + 1):
        batch = [(x, y) for key, x, y in rows if fraction >= 1.0 or _u(f"batch:{seed}:{t}:{key}") < fraction]
        if not batch:
            continue
        g = np.zeros(dim)
        for x, y in batch:
            g += (1.0 / (1.0 + math.exp(-float(np.dot(w, x)))) - y) * np.asarray(x)
        new = w - step / math.sqrt(t) * g / len(batch)
        updates += 1
        diff = np.linalg.norm(new - w)
        w = new
        if updates >= 2 and diff < 0.001 * max(np.linalg.norm(new), 1.0):
            break
    return w


@pytest.fixture(scope="module")
def prepared_small(spark, small_dir):
    return reports.prepared(spark, small_dir)


def _train_rows(p):
    return [(r["url"], list(r["scaled"]), float(r["label"])) for r in p.split("train").collect()]


@pytest.mark.parametrize("iterations,step,fraction", [(5, 50.0, 0.5), (10, 10.0, 0.8), (30, 1.0, 1.0)])
def test_sgd_matches_brute_force(prepared_small, iterations, step, fraction):
    p = prepared_small
    fit = fit_sgd(p.split("train"), p.dim, iterations, step, fraction)
    expected = _brute_sgd(_train_rows(p), p.dim, iterations, step, fraction)
    assert np.allclose(fit.weights, expected, rtol=1e-9, atol=1e-9)


def test_grid_equals_separate_fits(prepared_small):
    p = prepared_small
    fits = fit_grid(p.split("train"), p.dim, GRID_ITERATIONS, GRID_STEPS, GRID_FRACTIONS)
    assert len(fits) == 36
    rows = _train_rows(p)
    for f in fits[::7]:
        expected = _brute_sgd(rows, p.dim, f.num_iterations, f.step_size, f.fraction)
        assert np.allclose(f.weights, expected, rtol=1e-9, atol=1e-9)


def test_empty_train_split_fails(spark, prepared_small):
    p = prepared_small
    with pytest.raises(ValueError):
        fit_sgd(p.split("train").limit(0), p.dim, 5, 50.0, 0.5)


def test_split_is_by_url_and_repeatable(spark, small_dir):
    a = reports.split_assignment(spark, small_dir).collect()
    for r in a:
        u = _u(f"split:42:{r['url']}")
        expected = "train" if u < 0.8 else ("validation" if u < 0.9 else "test")
        assert r["split"] == expected


def test_probability_auc_matches_pairs(spark):
    # Made-up scores with ties, across two groups.
    rng = np.random.default_rng(7)
    rows = [(int(g), float(round(rng.random(), 1)), int(rng.random() < 0.4)) for g in (0, 1) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, probability double, label int")
    got = {r["g"]: r["auc"] for r in evaluation.probability_auc(df, ["g"]).collect()}
    for g in (0, 1):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_probability_auc_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "AUC_BUCKET_ROWS", 50)
    rng = np.random.default_rng(3)
    rows = [(float(rng.random()), int(rng.random() < 0.5)) for _ in range(800)]
    df = spark.createDataFrame(rows, "probability double, label int")
    got = evaluation.probability_auc(df).collect()[0]["auc"]
    pos = np.array([s for s, y in rows if y == 1])
    neg = np.array([s for s, y in rows if y == 0])
    wins = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum())
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(float(rng.random() ** (1 + y)), y) for y in (0, 1) for _ in range(2000)]
    df = spark.createDataFrame(rows, "probability double, label int")
    exact = evaluation.probability_auc(df).collect()[0]["auc"]
    assert evaluation.binned_auc(df) == pytest.approx(exact, abs=0.01)


def test_class_auc_is_mean_of_rates(spark, small_dir):
    p, w = reports.default_model(spark, small_dir)
    row = training.split_auc(p, w, "test").collect()[0]
    pred = training.labeled_predictions(p, w).where(F.col("split") == "test").collect()
    tp = sum(1 for r in pred if r["prediction"] == 1 and r["label"] == 1)
    tn = sum(1 for r in pred if r["prediction"] == 0 and r["label"] == 0)
    pos = sum(1 for r in pred if r["label"] == 1)
    neg = len(pred) - pos
    if pos and neg:
        assert row["auc"] == pytest.approx((tp / pos + tn / neg) / 2)
    else:
        assert row["auc"] is None


@pytest.mark.parametrize("scale_on", ["all", "train"])
def test_grouped_statistics_match_direct_aggregation(spark, small_dir, scale_on):
    from verdant.operators import features
    from verdant.operators.sampling import assign_split

    p = reports.prepared(spark, small_dir, scale_on)
    enc = assign_split(features.encode(reports.clean_judged(spark, small_dir), p.dictionary))
    basis = enc if scale_on == "all" else enc.where(F.col("split") == "train")
    direct = features.fit_statistics(basis, p.dictionary.names())
    for a, b in zip(direct.mean + direct.std, p.stats.mean + p.stats.std):
        if a is None:
            assert b is None
        else:
            assert b == pytest.approx(a, rel=1e-12, abs=1e-12)


def test_calibration_and_binned_auc_on_test_split(spark, small_dir):
    pred = evaluation.with_probability(
        training.labeled_predictions(*reports.default_model(spark, small_dir))
    ).where(F.col("split") == "test")
    rows = [(r["probability"], r["label"]) for r in pred.collect()]
    got = {r["bin"]: r for r in evaluation.calibration(pred).collect()}
    bins = {}
    for prob, y in rows:
        bins.setdefault(min(int(math.floor(prob * 10)), 9), []).append((prob, y))
    assert set(got) == set(bins)
    for b, members in bins.items():
        assert got[b]["rows"] == len(members)
        assert got[b]["mean_probability"] == pytest.approx(sum(p for p, _ in members) / len(members))
        assert got[b]["evergreen_rate"] == pytest.approx(sum(y for _, y in members) / len(members))
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if pos and neg:
        exact = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
        assert evaluation.binned_auc(pred) == pytest.approx(exact, rel=0.005)


def test_constant_feature_scales_to_zero_across_categories(spark):
    from verdant.operators import features

    rows = [(c, [0.1] * 14) for c in ("a", "b", "c") for _ in range(7)]
    df = spark.createDataFrame(rows, "category string, features array<double>")
    dictionary, stats = features.fit_dictionary_and_statistics(df)
    assert stats.std[-14:] == (0.0,) * 14
    scaled = features.scale(features.encode(df, dictionary), stats).first()["scaled"]
    assert scaled[-14:] == [0.0] * 14


def test_batch_statistics_cover_every_unseen_category(spark):
    from verdant.operators import features

    n = 20_002
    df = spark.range(n).selectExpr("concat('c', id) as category", "transform(sequence(1, 14), j -> cast(id as double)) as features")
    stats = features.statistics_by_category(df, features.Dictionary(("c5",)))
    assert stats.rows == n
    assert stats.mean[0] == pytest.approx(1 / n)
    assert stats.mean[-1] == pytest.approx((n - 1) / 2)
    assert stats.std[-1] == pytest.approx(math.sqrt(n * (n + 1) / 12))


def test_text_model_reads_each_text_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def page(i):
        reads.add(1)
        return "bread and soup recipe" if i % 2 else "election news of today"

    rows = spark.range(40).select(page("id").alias("_text"), (F.col("id") % 2).alias("label"), F.array(F.lit(0.5)).alias("scaled"))
    spark.range(1).observe(Observation("seen"), F.count("*").alias("n")).collect()  # scoring must work in such a session too
    model = learned.fit(rows)
    assert reads.value == 40
    got = {r["label"]: r["probability"] for r in learned.probability(model, rows).collect()}
    assert got[0] < 0.5 < got[1]
