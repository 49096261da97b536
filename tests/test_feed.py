"""Feed reports against DuckDB SQL over the same Parquet tables."""

import duckdb
import pandas as pd
import pytest

from verdant.plans import feed, reports


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("labeled_pages", "unlabeled_pages", "page_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _same(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    got = got[list(want.columns)].sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in want.columns:
        if pd.api.types.is_datetime64_any_dtype(want[c]):
            a = pd.to_datetime(got[c]).dt.tz_localize(None) if getattr(got[c].dt, "tz", None) else pd.to_datetime(got[c])
            b = pd.to_datetime(want[c]).dt.tz_localize(None) if getattr(want[c].dt, "tz", None) else pd.to_datetime(want[c])
            assert (a.values == b.values).all(), c
        elif pd.api.types.is_float_dtype(want[c]):
            assert got[c].astype(float).values == pytest.approx(want[c].astype(float).values), c
        else:
            assert [None if pd.isna(x) else x for x in got[c]] == [None if pd.isna(x) else x for x in want[c]], c


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_dedupe_redeliveries(spark, data_dir):
    got = feed.dedupe_redeliveries(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, feed.DEDUPE_REDELIVERIES_SQL), ["fetch_id"])


def test_top_hosts(spark, data_dir):
    got = feed.top_hosts_by_fetches(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, feed.TOP_HOSTS_BY_FETCHES_SQL), ["rank"])


def test_heavy_hosts(spark, data_dir):
    got = feed.approx_heavy_hosts(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, feed.HEAVY_HOSTS_SQL), ["host"])


def test_duplicate_labeled_rows(spark, data_dir):
    got = reports.duplicate_labeled_rows(spark, data_dir).toPandas()
    want = _duck(data_dir, reports.DUPLICATE_LABELED_ROWS_SQL)
    _same(got, want, ["url", "page_id", "fetched_at", "copies"])


def test_quantiles_within_rank_error(spark, small_dir):
    got = feed.approx_feature_quantiles(spark, small_dir).collect()
    clean = reports.clean_crawled(spark, small_dir).dropDuplicates(["fetch_id"]).collect()
    n = len(clean)
    from verdant.schema import FEATURES

    for r in got:
        j = FEATURES.index(r["feature"])
        values = sorted(c["features"][j] for c in clean)

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            need = q * n
            for i, v in enumerate(values):
                if i + 1 >= need:
                    return v
            return values[-1]

        assert exact(r["q"] - 0.01) <= r["value"] <= exact(r["q"] + 0.01)


def test_distinct_urls_within_five_percent(spark, data_dir):
    got = {r["category"]: r["approx_urls"] for r in feed.approx_distinct_pages_by_category(spark, data_dir).collect()}
    exact = {}
    for r in reports.clean_crawled(spark, data_dir).select("category", "url").distinct().collect():
        exact[r["category"]] = exact.get(r["category"], 0) + 1
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_drift_matches_pandas(spark, small_dir):
    from verdant.schema import FEATURES

    got = {r["feature"]: r for r in feed.feature_drift_report(spark, small_dir).collect()}
    lab = pd.DataFrame([r["features"] for r in reports.clean_judged(spark, small_dir).collect()], columns=FEATURES)
    sc = pd.DataFrame(
        [r["features"] for r in reports.clean_crawled(spark, small_dir).dropDuplicates(["fetch_id"]).collect()],
        columns=FEATURES,
    )
    for c in FEATURES:
        assert got[c]["labeled_mean"] == pytest.approx(lab[c].mean())
        assert got[c]["scoring_mean"] == pytest.approx(sc[c].mean())
        sd = lab[c].std()
        if sd and sd > 0:
            assert got[c]["shift"] == pytest.approx((sc[c].mean() - lab[c].mean()) / sd)
        else:
            assert got[c]["shift"] is None


def test_category_label_balance(spark, data_dir):
    got = reports.category_label_balance(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.CATEGORY_LABEL_BALANCE_SQL), ["category"])


def test_conflicting_label_urls(spark, data_dir):
    got = reports.conflicting_label_urls(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.CONFLICTING_LABEL_URLS_SQL), ["url"])


def test_input_row_counts(spark, data_dir):
    got = reports.input_row_counts(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.INPUT_ROW_COUNTS_SQL), ["table_name"])


def test_split_counts(spark, data_dir):
    got = reports.split_counts(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.SPLIT_COUNTS_SQL), ["split"])


def test_missing_value_profile(spark, data_dir):
    got = reports.missing_value_profile(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.MISSING_VALUE_PROFILE_SQL), ["table_name", "feature"])


def test_category_dictionary(spark, data_dir):
    got = reports.category_dictionary(spark, data_dir).toPandas()
    _same(got, _duck(data_dir, reports.CATEGORY_DICTIONARY_SQL), ["idx"])
