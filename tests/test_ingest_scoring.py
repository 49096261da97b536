"""Ingestion of landed lines, and scoring reports against brute-force versions."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from verdant.operators import ingest
from verdant.plans import scoring
from verdant.plans.output import completed_attempt, resumable_write
from verdant.schema import FEATURES

HEADER = "\t".join(["url", "urlid", "boilerplate", "alchemy_category", *FEATURES, "label"])


def _line(url, cat="news", feats=None, label="1", quoted=False):
    feats = feats or ["0.5"] * len(FEATURES)
    fields = [url, "1", '{"title":"t"}', cat, *feats]
    if label is not None:
        fields.append(label)
    if quoted:
        fields = ['"' + f.replace('"', '""') + '"' for f in fields]
    return "\t".join(fields)


def test_ingest_rules(spark):
    # Made-up landed files: one plain train file with CR endings, one quoted test file.
    train = "landing/2026-01-01/train-a.tsv"
    test = "landing/2026-01-01/test-b.tsv"
    lines = [
        (1, train, 0, "﻿" + HEADER + "\r"),
        (2, train, 1, _line("http://a.example/1") + "\r"),
        (3, train, 2, ""),
        (4, train, 3, "\r"),
        (5, train, 4, _line("http://a.example/2", feats=["?"] * 13 + ["n/a"])),
        (6, train, 5, _line("http://a.example/3", cat="")),
        (7, train, 6, _line("http://a.example/4", label="2")),
        (8, train, 7, _line("http://a.example/5") + "\textra"),
        (9, test, 0, HEADER),
        (10, test, 1, _line("http://b.example/1", label=None, quoted=True)),
        (11, test, 2, _line("http://b.example/1", label=None, quoted=True)),
        (12, test, 3, _line("http://b.example/2", feats=["1,5"] + ["0.5"] * 13, label=None)),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    checked = ingest.checked_lines(df)
    reasons = {r["line_id"]: r["reason"] for r in checked.collect()}
    assert reasons == {
        2: None, 5: "bad_number", 6: "missing_category", 7: "bad_label", 8: "field_count",
        10: None, 11: None, 12: "bad_number",
    }
    lab = ingest.accepted_labeled(checked).collect()
    assert [(r["line_id"], r["url"], r["label"]) for r in lab] == [(2, "http://a.example/1", 1)]
    unl = sorted(ingest.accepted_unlabeled(checked).collect(), key=lambda r: r["line_id"])
    assert [r["url"] for r in unl] == ["http://b.example/1", "http://b.example/1"]
    counts = {r["file_name"]: r for r in ingest.file_counts(df).collect()}
    assert (counts[train]["data_lines"], counts[train]["accepted"], counts[train]["rejected"]) == (5, 1, 4)
    assert (counts[test]["data_lines"], counts[test]["accepted"], counts[test]["rejected"]) == (3, 2, 1)


def _brute_flips(rows):
    pages = {}
    for r in rows:
        pages.setdefault(r["page_id"], []).append(r)
    out = {}
    for pid, rs in pages.items():
        rs.sort(key=lambda r: (r["fetched_at"], r["fetch_id"]))
        if len(rs) < 2:
            continue
        flips = sum(1 for a, b in zip(rs, rs[1:]) if a["prediction"] != b["prediction"])
        out[pid] = (rs[-1]["url"], len(rs), flips, rs[0]["prediction"], rs[-1]["prediction"])
    return out


def test_flips_match_brute_force_with_a_hot_page(spark):
    # Made-up fetches: page 7 is hot and spans many range partitions.
    rows = []
    fid = 0
    for pid, n in [(7, 400), (1, 3), (2, 1), (3, 6)]:
        for i in range(n):
            fid += 1
            rows.append((fid, pid, f"http://h{pid}.example/", datetime.datetime(2026, 1, 1) + datetime.timedelta(minutes=(i * 37) % 97), (i * 7919 + pid) % 3 % 2))
    df = spark.createDataFrame(rows, "fetch_id long, page_id long, url string, fetched_at timestamp, prediction int")
    got = {r["page_id"]: (r["url"], r["fetches"], r["flips"], r["first_prediction"], r["last_prediction"]) for r in scoring.flips(df.repartition(8)).collect()}
    assert got == _brute_flips([r.asDict() for r in df.collect()])


def test_latest_per_page_ignores_arrival_order(spark, small_dir):
    per_fetch = scoring.fetch_probabilities(spark, small_dir).select(
        "fetch_id", "page_id", "url", "fetched_at", "prediction"
    )
    whole = {r["page_id"]: r.asDict() for r in scoring.latest_per_page(per_fetch).collect()}
    a, b = per_fetch.randomSplit([0.5, 0.5], seed=1)
    table = scoring.latest_per_page(b)
    merged = {r["page_id"]: r.asDict() for r in scoring.merge_latest(table, scoring.latest_per_page(a)).collect()}
    assert merged == whole


def test_resume_after_partial_attempt(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "scores")
    # A stopped attempt: rows written, no completion marker.
    spark.range(3).write.parquet(f"{out}/attempt-stopped/table")
    assert completed_attempt(spark, out) is None
    first = scoring.resume_scoring(spark, small_dir, out)
    expected = scoring.scored_feed(spark, small_dir, "batch").select(*scoring.SCORED_COLUMNS)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, expected.collect()))
    done = completed_attempt(spark, out)
    assert done is not None
    again = resumable_write(spark, lambda: pytest.fail("a completed output must not be redone"), out)
    assert again.count() == first.count()


def test_landing_day_rerun_replaces_only_that_day(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "by-day")
    full = scoring.score_landing_days(spark, small_dir, table)
    rows = sorted(map(tuple, full.select("landed_day", *scoring.SCORED_COLUMNS).collect()))
    day = str(rows[0][0])
    again = scoring.score_landing_days(spark, small_dir, table, [day])
    assert sorted(map(tuple, again.select("landed_day", *scoring.SCORED_COLUMNS).collect())) == rows
    assert again.where(F.col("landed_day") == day).count() >= 1


def test_flips_and_agreement_on_tables(spark, odd_dir):
    per_fetch = scoring.fetch_probabilities(spark, odd_dir)
    rows = [r.asDict() for r in per_fetch.select("fetch_id", "page_id", "url", "fetched_at", "prediction").collect()]
    got = {
        r["page_id"]: (r["url"], r["fetches"], r["flips"], r["first_prediction"], r["last_prediction"])
        for r in scoring.flips(per_fetch).collect()
    }
    assert got == _brute_flips(rows)
    agreement = {r["url"]: tuple(r)[1:] for r in scoring.feed_label_agreement(spark, odd_dir).collect()}
    from verdant.plans.reports import clean_judged

    labels = {}
    for r in clean_judged(spark, odd_dir).collect():
        n, e = labels.get(r["url"], (0, 0))
        labels[r["url"]] = (n + 1, e + (r["label"] == 1))
    fetches = {}
    for r in rows:
        n, e = fetches.get(r["url"], (0, 0))
        fetches[r["url"]] = (n + 1, e + (r["prediction"] == 1))
    want = {u: (*fetches[u], *labels[u]) for u in fetches if u in labels}
    assert agreement == want


def test_page_verdicts_and_host_shares_on_tables(spark, odd_dir):
    per_fetch = scoring.fetch_probabilities(spark, odd_dir)
    rows = [r.asDict() for r in per_fetch.select("fetch_id", "page_id", "url", "fetched_at", "prediction").collect()]
    assert len({r["fetch_id"] for r in rows}) == len(rows)
    latest = {}
    for r in rows:
        key = (r["fetched_at"], r["fetch_id"])
        best = latest.get(r["page_id"])
        if best is None or key > (best[0]["fetched_at"], best[0]["fetch_id"]):
            latest[r["page_id"]] = (r, (best[1] if best else 0) + 1)
        else:
            latest[r["page_id"]] = (best[0], best[1] + 1)
    got = {r["page_id"]: r.asDict() for r in scoring.latest_per_page(per_fetch).collect()}
    assert set(got) == set(latest)
    for pid, (r, n) in latest.items():
        g = got[pid]
        assert (g["fetch_id"], g["url"], g["prediction"], g["fetches"]) == (r["fetch_id"], r["url"], r["prediction"], n)
    hosts = {}
    for r in rows:
        u = r["url"].replace('"', "")
        h = (u.split("://", 1)[1] if "://" in u else u)
        h = h.split("/", 1)[0].split("?", 1)[0].lower() if "://" in u else u.lower()
        n, e = hosts.get(h, (0, 0))
        hosts[h] = (n + 1, e + (r["prediction"] == 1))
    share = {r["host"]: (r["fetches"], r["evergreen"]) for r in scoring.host_share(per_fetch).collect()}
    assert share == hosts
