"""Models fitted together against the same models fitted one by one."""

import pytest
from pyspark.sql import functions as F

from verdant.operators import cleaning
from verdant.operators.evaluation import confusion, predict
from verdant.operators.features import encode, fit_dictionary_and_statistics, scale
from verdant.operators.sgd import fit_sgd
from verdant.plans import experiments, reports, training
from verdant.sources.tables import labeled_pages


def _auc(rows, weights):
    return confusion(predict(rows, weights)).collect()[0]


def test_folds_equal_separate_fits(spark, small_dir):
    p = reports.prepared(spark, small_dir)
    found = {r["grid_pos"]: r for r in experiments.cross_validated_grid_search(spark, small_dir).collect()}
    rows = p.examples.where("split <> 'test'").withColumn("fold", experiments.fold_of("url")).cache()
    for pos in (0, 22):
        r = found[pos]
        aucs = []
        for fold in range(5):
            fit = fit_sgd(rows.where(F.col("fold") != fold), p.dim, r["num_iterations"], r["step_size"], r["mini_batch_fraction"])
            aucs.append(_auc(rows.where(F.col("fold") == fold), fit.weights)["auc"])
        aucs = [a for a in aucs if a is not None]
        assert r["folds"] == len(aucs)
        assert (r["mean_auc"], r["min_auc"]) == pytest.approx((sum(aucs) / len(aucs), min(aucs)))
    best = max(found.values(), key=lambda r: (round(r["mean_auc"], 9), r["grid_pos"]))
    assert [r["grid_pos"] for r in found.values() if r["best"]] == [best["grid_pos"]] and len(found) == 36


def test_months_equal_separate_fits(spark, small_dir):
    clean = cleaning.clean_labeled(labeled_pages(spark, small_dir), ["fetched_at"]).withColumn("first", F.trunc("fetched_at", "month")).cache()
    found = {r["month"]: r for r in experiments.monthly_backtest(spark, small_dir).collect()}
    months = sorted(r["first"] for r in clean.select("first").distinct().collect())
    assert sorted(found) == months[1:]
    for month in (months[1], months[-1]):
        past, now = clean.where(F.col("first") < month), clean.where(F.col("first") == month)
        dictionary, stats = fit_dictionary_and_statistics(past)
        fit = fit_sgd(scale(encode(past, dictionary), stats), dictionary.dim, 5, 50.0, 0.5)
        expected = _auc(scale(encode(now, dictionary), stats), fit.weights)
        r = found[month]
        assert r["train_rows"] == past.count()
        assert [r[c] for c in ("test_rows", "tp", "fn", "fp", "tn")] == [expected[c] for c in ("rows", "tp", "fn", "fp", "tn")]
        assert r["auc"] == pytest.approx(expected["auc"]) if expected["auc"] is not None else r["auc"] is None


def test_dropped_inputs_equal_shorter_vectors(spark, small_dir):
    p = reports.prepared(spark, small_dir)
    found = {r["dropped"]: r for r in experiments.drop_input_report(spark, small_dir).collect()}
    assert len(found) == 16 and found["none"]["test_loss"] in (0.0, None)
    k = p.dictionary.size
    for name, gone in (("category", range(k)), ("link_ratio", [k + p.dictionary.numbers.index("link_ratio")])):
        left = [j for j in range(p.dim) if j not in gone]
        shorter = p.examples.withColumn("scaled", F.array(*[F.col("scaled")[j] for j in left]))
        fit = fit_sgd(shorter.where("split = 'train'"), len(left), 5, 50.0, 0.5)
        for split in ("validation", "test"):
            assert found[name][f"{split}_auc"] == _auc(shorter.where(F.col("split") == split), fit.weights)["auc"]


def test_page_features(spark, small_dir):
    found = {r["feature_set"]: r for r in experiments.train_with_page_features(spark, small_dir).collect()}
    assert {name: r["numeric_features"] for name, r in found.items()} == {"given": 14, "extended": 19}
    assert found["given"]["test_auc"] == reports.holdout_auc(spark, small_dir).collect()[0]["auc"]
    assert found["given"]["validation_auc"] == reports.validation_auc_default(spark, small_dir).collect()[0]["auc"]
    row = spark.createDataFrame([("ab 猫\t\n x", "http://a/1/22")], "text string, url string").select(*experiments.page_numbers("text", "url").values()).collect()[0]
    assert list(row) == [8.0, 3.0, 13.0, 4.0, 3.0]


def test_saved_model_scores_like_the_fitted_one(spark, small_dir, scratch_dir):
    p = reports.prepared(spark, small_dir)
    weights = training.fit_model(p).weights
    training.save_model(spark, training.Model(p.dictionary, p.stats, weights), f"{scratch_dir}/model")
    model = training.load_model(spark, f"{scratch_dir}/model")
    assert model == training.Model(p.dictionary, p.stats, weights)
    rows = reports.clean_crawled(spark, small_dir)
    margins = [sorted(r["margin"] for r in training.score(rows, m, weights, "train").collect()) for m in (p, model)]
    assert margins[0] == margins[1]


def test_judgements_join_the_first_delivery(spark):
    crawled = spark.createDataFrame(
        [(1, "new", "b", [2.0], 5), (1, "old", "a", [1.0], 3), (2, "x", "a", [0.0], 1)], "fetch_id long, url string, category string, features array<double>, landed_at int"
    )
    # Judgements made up for the test: a repeat, an invalid label, none at all, and an unknown fetch.
    judgements = spark.createDataFrame([(1, '"1"'), (1, "1"), (2, "?"), (2, None), (9, "0")], "fetch_id long, label string")
    assert [tuple(r) for r in experiments.judged_fetches(judgements, crawled).collect()] == [("old", "a", [1.0], 1)] * 2
