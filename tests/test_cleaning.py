"""Validation rules, checked against a plain-Python reading of the same rules."""

import math

from pyspark.sql import functions as F

from verdant.functions import columns
from verdant.operators import cleaning
from verdant.schema import FEATURES
from verdant.sources.tables import labeled_pages


def _number_ok(v):
    if v is None:
        return False
    s = v.replace('"', "")
    if s == "?":
        return True
    s = s.strip()
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return False
    return math.isfinite(float(s))


def _row_reason(r):
    cat = r["category"]
    if cat is None or cat.replace('"', "") == "":
        return "missing_category"
    if not all(_number_ok(r[c]) for c in FEATURES):
        return "bad_number"
    lab = r["label"]
    if lab is None or lab.replace('"', "") not in ("0", "1"):
        return "bad_label"
    return None


def _check_reasons(spark, data_dir):
    raw = labeled_pages(spark, data_dir).withColumn("_i", F.monotonically_increasing_id())
    got = cleaning.with_reason(raw, labeled=True).select("_i", "reason").toPandas()
    expected = {r["_i"]: _row_reason(r) for r in raw.collect()}
    assert len(got) == len(expected)
    for i, reason in zip(got["_i"], got["reason"]):
        assert reason == expected[i] or (reason is None and expected[i] is None)


def test_reasons_match_plain_rules_small(spark, small_dir):
    _check_reasons(spark, small_dir)


def test_reasons_match_plain_rules_odd(spark, odd_dir):
    _check_reasons(spark, odd_dir)


def test_made_up_values(spark):
    # Made-up raw rows covering quotes, the missing mark and junk strings.
    base = {c: "0.5" for c in FEATURES}
    rows = []
    for value, ok in [
        ('"0.51"', True), ("?", True), ('"?"', True), (" 0.3", True), ("1e3", True),
        ("", False), ("NaN", False), ("inf", False), ("1,5", False), ("n/a", False),
        ("-", False), ("0.2.1", False), (None, False), ("1e999", False),
    ]:
        r = dict(base, avg_link_len=value, category="news", label="1")
        rows.append((r, ok))
    schema = "category string, label string, " + ", ".join(f"{c} string" for c in FEATURES)
    df = spark.createDataFrame([tuple([r["category"], r["label"], *[r[c] for c in FEATURES]]) for r, _ in rows], schema)
    got = [x["reason"] for x in cleaning.with_reason(df, labeled=True).select("reason").collect()]
    assert [g is None for g in got] == [ok for _, ok in rows]


def test_label_and_category_rules(spark):
    schema = "category string, label string, " + ", ".join(f"{c} string" for c in FEATURES)
    nums = ["1"] * len(FEATURES)
    df = spark.createDataFrame(
        [
            ("news", "1", *nums),
            ('"news"', '"0"', *nums),
            ("news", "1.0", *nums),
            ("news", "2", *nums),
            ("news", None, *nums),
            ('""', "1", *nums),
            (None, "1", *nums),
            ("?", "0", *nums),
        ],
        schema,
    )
    got = [x["reason"] for x in cleaning.with_reason(df, labeled=True).select("reason").collect()]
    assert got == [None, None, "bad_label", "bad_label", "bad_label", "missing_category", "missing_category", None]
    clean = cleaning.clean_labeled(df.withColumn("url", F.lit("u")).withColumn("page_id", F.lit(1)))
    assert sorted(r["label"] for r in clean.collect()) == [0, 0, 1]


def test_numbers_may_start_or_end_with_their_point(spark):
    cases = {".5": 0.5, "-.5e1": -5.0, "5.": 5.0, " 1.5\t": 1.5, '"?"': 0.0, ".": None, "e5": None, "1,5": None, "NaN": None, "": None}
    df = spark.createDataFrame([(c,) for c in cases], "raw string")
    got = df.select("raw", F.when(columns.number_is_valid("raw"), columns.number_value("raw")).alias("value")).collect()
    assert {r["raw"]: r["value"] for r in got} == cases
