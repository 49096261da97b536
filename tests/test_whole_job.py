"""Every step of the classifier's job against a version in plain Python and numpy that reads the same tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from verdant.plans import files, reports, scoring

NUMBERS = (
    "category_score avg_link_len link_ratio compression_ratio embed_ratio frame_based html_ratio "
    "image_ratio is_news front_page alnum_chars link_count url_words spelling_ratio"
).split()
GRID = [(t, s, f) for t in (1, 3, 5, 10) for s in (10.0, 50.0, 100.0) for f in (0.5, 0.8, 1.0)]


def unit(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def bare(text):
    return None if text is None else text.replace('"', "")


def number(text):
    """The value of a feature field, or None where it is not valid."""
    text = bare(text)
    if text == "?":
        return 0.0
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()):
        return None
    return float(text) if math.isfinite(float(text)) else None


def clean(rows, labeled):
    out = []
    for r in rows:
        x = [number(r[c]) for c in NUMBERS]
        if bare(r["category"]) and None not in x and (not labeled or bare(r["label"]) in ("0", "1")):
            out.append(r | {"url": bare(r["url"]), "category": bare(r["category"]), "x": x} | ({"y": int(bare(r["label"]))} if labeled else {}))
    return out


def encode(rows, categories):
    return np.array([[float(r["category"] == c) for c in categories] + r["x"] for r in rows])


def standardise(x, basis):
    std = basis.std(axis=0, ddof=1)
    std[(basis == basis[0]).all(axis=0)] = 0.0
    return np.divide(x - basis.mean(axis=0), std, out=np.zeros_like(x), where=std > 0)


def split_of(url):
    u = unit(f"split:42:{url}")
    return "train" if u < 0.8 else "validation" if u < 0.9 else "test"


def fit(x, y, urls, iterations, step, fraction):
    w = np.zeros(x.shape[1])
    updates = 0
    for t in range(1, iterations + 1):
        batch = np.array([fraction >= 1 or unit(f"batch:42:{t}:{u}") < fraction for u in urls])
        if not batch.any():
            continue
        error = 1 / (1 + np.exp(-(x[batch] @ w))) - y[batch]
        change = -step / math.sqrt(t) * (error @ x[batch]) / batch.sum()
        w = w + change
        updates += 1
        if updates > 1 and np.linalg.norm(change) < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


def counts(margin, y):
    """(tp, fn, fp, tn)"""
    hit = margin > 0
    return tuple(int(n) for n in ((hit & (y == 1)).sum(), (~hit & (y == 1)).sum(), (hit & (y == 0)).sum(), (~hit & (y == 0)).sum()))


def auc(margin, y):
    tp, fn, fp, tn = counts(margin, y)
    return (tp / (tp + fn) + tn / (tn + fp)) / 2 if tp + fn and fp + tn else None


def line(url, hit):
    return " 網址：  " + url + "==>預測:" + ("長青網頁(evergreen)" if hit else "暫時性網頁(ephemeral)")


def run_job(judged, crawled):
    """The whole job over clean rows: encoding, split, default model, grid and scores of the crawled rows."""
    j = SimpleNamespace(judged=judged, crawled=crawled, categories=sorted({r["category"] for r in judged}))
    j.names = [f"category:{c}" for c in j.categories] + NUMBERS
    j.encoded, j.feed = encode(judged, j.categories), encode(crawled, j.categories)
    j.x, j.feed_x = standardise(j.encoded, j.encoded), standardise(j.feed, j.feed)
    j.y, j.urls = np.array([r["y"] for r in judged]), np.array([r["url"] for r in judged])
    j.split = np.array([split_of(u) for u in j.urls])
    j.at = {s: j.split == s for s in ("train", "validation", "test")}
    train = j.at["train"]
    j.fit = lambda t, s, f: fit(j.x[train], j.y[train], j.urls[train], t, s, f)
    j.auc = lambda w, s: auc(j.x[j.at[s]] @ w, j.y[j.at[s]])
    j.default = j.fit(5, 50.0, 0.5)
    j.margin = j.x @ j.default
    j.grid = [j.fit(*point) for point in GRID]
    held = j.at["validation"]
    j.grid_counts = [counts(j.x[held] @ w, j.y[held]) for w in j.grid]
    j.value = [tp * (fp + tn) + tn * (tp + fn) for tp, fn, fp, tn in j.grid_counts]
    j.best = max(range(36), key=lambda g: (j.value[g], g))
    return j


def rows_of(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def job(odd_dir):
    return run_job(clean(rows_of(odd_dir, "labeled_pages"), True), clean(rows_of(odd_dir, "unlabeled_pages"), False))


def by_text(rows):
    """Rows in an order that does not depend on how floating-point sums were rounded."""
    return sorted(rows, key=lambda r: tuple(str(np.round(v, 6) + 0.0) if isinstance(v, (float, list, np.ndarray)) else str(v) for v in r))


def assert_same(got, want):
    """Equal as multisets, with numbers equal but for rounding."""
    got, want = by_text(map(tuple, got)), by_text(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w, strict=True):
            if isinstance(b, (float, np.ndarray)):
                np.testing.assert_allclose(a, b, rtol=1e-7, atol=1e-7)
            else:
                assert a == b


def test_vectors(spark, odd_dir, job):
    assert_same(reports.encode_labeled_rows(spark, odd_dir).select("url", "label", "features").collect(), list(zip(job.urls, job.y, job.encoded)))
    assert_same(reports.scale_labeled_features(spark, odd_dir).select("url", "label", "scaled").collect(), list(zip(job.urls, job.y, job.x)))
    ids = [(r["fetch_id"], r["url"]) for r in job.crawled]
    unseen = [r["category"] not in job.categories for r in job.crawled]
    assert_same(reports.encode_scoring_rows(spark, odd_dir).select("fetch_id", "url", "features", "unseen").collect(), [(*i, x, u) for i, x, u in zip(ids, job.feed, unseen)])
    assert_same(reports.scale_scoring_batch(spark, odd_dir).select("fetch_id", "url", "scaled").collect(), [(*i, x) for i, x in zip(ids, job.feed_x)])
    assert_same(reports.unseen_category_rows(spark, odd_dir).select("fetch_id", "category").collect(), [(r["fetch_id"], r["category"]) for r, u in zip(job.crawled, unseen) if u])


def test_dictionary_and_counts(spark, odd_dir, job):
    n = Counter(r["category"] for r in job.judged)
    got = reports.category_dictionary(spark, odd_dir).select("idx", "category", "rows").collect()
    assert sorted(map(tuple, got)) == [(i, c, n[c]) for i, c in enumerate(job.categories)]
    got = {r["split"]: (r["rows"], r["positives"], r["negatives"]) for r in reports.split_counts(spark, odd_dir).collect()}
    assert got == {s: (int(at.sum()), int(job.y[at].sum()), int((1 - job.y[at]).sum())) for s, at in job.at.items()}
    tables = {name: rows_of(odd_dir, name) for name in ("labeled_pages", "unlabeled_pages")}
    valid = {"labeled_pages": job.judged, "unlabeled_pages": job.crawled}
    want = [(t, len(rows), len(valid[t]), len({v["url"] for v in valid[t]} - {None})) for t, rows in tables.items()]
    assert sorted(map(tuple, reports.input_row_counts(spark, odd_dir).collect())) == want
    spellings, places = defaultdict(set), defaultdict(Counter)
    for name, rows in tables.items():
        for c in (bare(r["category"]) for r in rows if r["category"] is not None):
            spellings[c.strip().lower()].add(c)
            places[c.strip().lower()][name] += 1
    want = [(k, sorted(v), places[k]["labeled_pages"], places[k]["unlabeled_pages"]) for k, v in spellings.items() if len(v) > 1]
    assert sorted(map(tuple, reports.category_variants(spark, odd_dir).collect())) == sorted(want)


def test_default_model_and_its_errors(spark, odd_dir, job):
    hit = (job.margin > 0).astype(int)
    got = reports.predict_labeled_rows(spark, odd_dir).select("url", "split", "label", "margin", "prediction").collect()
    assert_same(got, list(zip(job.urls, job.split, job.y, job.margin, hit)))
    held = ~job.at["train"]
    assert Counter(map(tuple, reports.prediction_label_pairs(spark, odd_dir).collect())) == Counter(zip(job.split[held], hit[held], job.y[held]))
    category = np.array([r["category"] for r in job.judged])
    wrong = job.at["test"] & (hit != job.y)
    assert_same(reports.misclassified_test_pages(spark, odd_dir).collect(), list(zip(job.urls[wrong], category[wrong], job.y[wrong], hit[wrong], job.margin[wrong])))
    want = []
    for c in set(category[held]):
        at = held & (category == c)
        want.append((c, int(at.sum()), int((hit[at] == job.y[at]).sum()), auc(job.margin[at], job.y[at])))
    assert_same(reports.auc_by_category(spark, odd_dir).collect(), want)


def test_first_test_rows_are_shown_with_the_test_auc(spark, odd_dir, job):
    at = np.flatnonzero(job.at["test"])
    order = sorted(at, key=lambda i: (job.urls[i], list(job.x[i])))[:50]
    got = reports.inspect_predictions(spark, odd_dir).collect()
    assert [r["url"] for r in got] == [job.urls[i] for i in order]
    for r, i in zip(got, order):
        hit = int(job.margin[i] > 0)
        assert (r["label"], r["prediction"], r["correct"]) == (job.y[i], hit, hit == job.y[i])
        assert r["scaled"] == pytest.approx(job.x[i], abs=1e-9) and r["test_auc"] == pytest.approx(job.auc(job.default, "test"))


def test_convergence_trace(spark, odd_dir, job):
    train = job.at["train"]
    before = np.zeros(len(job.names))
    for r in reports.sgd_convergence_trace(spark, odd_dir).orderBy("t").collect():
        after = job.fit(r["t"], 50.0, 0.5)
        assert r["batch_rows"] == sum(unit(f"batch:42:{r['t']}:{u}") < 0.5 for u in job.urls[train])
        assert (r["step_norm"], r["weight_norm"]) == pytest.approx((np.linalg.norm(after - before), np.linalg.norm(after)))
        before = after
    assert before == pytest.approx(job.default)


def test_grid_and_its_winner(spark, odd_dir, job):
    got = reports.grid_search_auc(spark, odd_dir).orderBy("grid_pos").collect()
    for g, (r, point, (tp, fn, fp, tn)) in enumerate(zip(got, GRID, job.grid_counts, strict=True)):
        assert tuple(r)[:6] == (g, *point, tp, tn)
        assert r["auc"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
    (best,) = reports.best_grid_params(spark, odd_dir).collect()
    assert (best["grid_pos"], best["tied"]) == (job.best, job.value.count(job.value[job.best]))
    sweep = {(r["param"], r["value"]): (r["grid_pos"], r["auc"]) for r in reports.param_sweep(spark, odd_dir).collect()}
    last = {(name, float(point[i])): g for i, name in enumerate(("numIterations", "stepSize", "miniBatchFraction")) for g, point in enumerate(GRID)}
    assert sweep == {key: (g, got[g]["auc"]) for key, g in last.items()}
    with pytest.raises(ValueError):
        reports.param_sweep(spark, odd_dir, ["no such parameter"])


def test_probability_grid(spark, odd_dir, job):
    at = job.at["validation"]
    got = reports.grid_search_probability_auc(spark, odd_dir).orderBy("grid_pos").collect()
    for r, w in zip(got, job.grid, strict=True):
        margin = np.round(job.x[at] @ w, 9)
        above = margin[job.y[at] == 1][:, None] - margin[job.y[at] == 0][None, :]
        assert r["auc"] == pytest.approx(((above > 0) + 0.5 * (above == 0)).mean())
    assert [r["grid_pos"] for r in got if r["best"]] == [max(got, key=lambda r: (r["auc"], r["grid_pos"]))["grid_pos"]]


def test_refits_and_comparison(spark, odd_dir, job):
    t, step, fraction = GRID[job.best]
    tuned, swapped = job.grid[job.best], job.fit(t, float(t), fraction)
    refit = reports.refit_swapped_step(spark, odd_dir).orderBy("pos").collect()
    assert [r["name"] for r in refit] == job.names
    assert [r["weight"] for r in refit] == pytest.approx(swapped) and refit[0]["test_auc"] == pytest.approx(job.auc(swapped, "test"))
    top = sorted(range(len(tuned)), key=lambda i: (-abs(tuned[i]), i))[:10]
    got = reports.top_feature_weights(spark, odd_dir).orderBy("rank").collect()
    assert [(r["rank"], r["pos"], r["name"]) for r in got] == [(n, i, job.names[i]) for n, i in enumerate(top, 1)]
    want = [("default", 5, 50.0, 0.5, job.default), ("tuned", t, step, fraction, tuned)]
    assert_same(reports.compare_default_and_tuned(spark, odd_dir).collect(), [(*p, job.auc(w, "validation"), job.auc(w, "test")) for *p, w in want])


def test_scored_lines_of_both_runs(spark, odd_dir, job):
    def scored(w):
        hits = (job.feed_x @ w > 0).astype(int)
        return [(r["fetch_id"], r["url"], hit, line(r["url"], hit)) for r, hit in zip(job.crawled, hits) if r["url"] is not None]

    whole = lambda df: [r for r in df.collect() if r["url"] is not None]
    want = scored(job.default)
    assert_same(whole(scoring.batch_score_pages(spark, odd_dir)), want)
    assert_same(whole(scoring.default_training_run(spark, odd_dir)), want)
    assert_same(whole(scoring.tuned_training_run(spark, odd_dir)), scored(job.grid[job.best]))
    hits = job.feed_x @ job.default > 0
    order = sorted(range(len(hits)), key=lambda i: (job.crawled[i]["landed_at"], job.crawled[i]["fetch_id"], job.crawled[i]["url"]))[:10]
    got = scoring.head_scoring_rows(spark, odd_dir).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(n, job.crawled[i]["fetch_id"], job.crawled[i]["url"], int(hits[i]), line(job.crawled[i]["url"], hits[i])) for n, i in enumerate(order, 1)]


def test_prepared_training_data(spark, odd_dir, job):
    assert_same(scoring.prepare_training_data(spark, odd_dir).select("url", "split", "label", "scaled").collect(), list(zip(job.urls, job.split, job.y, job.x)))


def test_runs_over_landed_lines(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    fields = ["url", "page_id", "boilerplate", "category", *NUMBERS, "label"]
    parts = {True: [], False: []}
    for r in rows_of(data_dir, "page_lines"):
        labeled = "/train-" in r["file_name"]
        values = r["line"].removesuffix("\r").split("\t")
        if r["line_no"] > 0 and r["line"].strip() and len(values) == len(fields) - (not labeled):
            parts[labeled].append(dict(zip(fields, values)) | {"line_id": r["line_id"]})
    job = run_job(clean(parts[True], True), clean(parts[False], False))
    for run, w in ((files.default_run_from_files, job.default), (files.tuned_run_from_files, job.grid[job.best])):
        hits = (job.feed_x @ w > 0).astype(int)
        assert_same(run(spark, data_dir).collect(), [(r["line_id"], r["url"], hit, line(r["url"], hit)) for r, hit in zip(job.crawled, hits)])
