"""Validation and cleaning of raw page rows.

Raw values arrive as strings, sometimes wrapped in double quotes, with
``?`` marking a missing number and occasional junk.  A row is valid when
its category is present, all 14 features are a finite number or ``?``,
and (for judged pages) its label is exactly 0 or 1 once unquoted.  Invalid
rows are never silently coerced: they are dropped from training input and
kept, with the first rule they break, for quarantine.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import (
    category_is_valid,
    label_is_valid,
    label_value,
    number_is_valid,
    number_value,
    unquote,
)
from verdant.schema import FEATURES

MISSING_CATEGORY = "missing_category"
BAD_NUMBER = "bad_number"
BAD_LABEL = "bad_label"
FIELD_COUNT = "field_count"


def features_are_valid(values: Sequence[Column]) -> Column:
    return reduce(and_, [number_is_valid(v) for v in values])


def features_array(values: Sequence[Column]) -> Column:
    return F.array(*[number_value(v) for v in values])


def rejection_reason(
    category: Column, features: Sequence[Column], label: Column | None
) -> Column:
    """The first rule a row breaks, or NULL when it is valid."""
    reason = F.when(~category_is_valid(category), F.lit(MISSING_CATEGORY)).when(
        ~features_are_valid(features), F.lit(BAD_NUMBER)
    )
    if label is not None:
        reason = reason.when(~label_is_valid(label), F.lit(BAD_LABEL))
    return reason


def with_reason(df: DataFrame, labeled: bool) -> DataFrame:
    label = F.col("label") if labeled else None
    return df.withColumn(
        "reason", rejection_reason(F.col("category"), [F.col(c) for c in FEATURES], label)
    )


def validate_labeled(pages: DataFrame) -> DataFrame:
    """One row per judged page row: url, page_id, valid, reason."""
    r = with_reason(pages, labeled=True)
    return r.select(
        unquote("url").alias("url"),
        "page_id",
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def clean_labeled(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid judged rows as url, page_id, category, features[14], label (plus ``keep`` columns)."""
    r = with_reason(pages, labeled=True).where(F.col("reason").isNull())
    return r.select(
        unquote("url").alias("url"),
        "page_id",
        unquote("category").alias("category"),
        features_array([F.col(c) for c in FEATURES]).alias("features"),
        label_value("label").alias("label"),
        *keep,
    )


def clean_unlabeled(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid crawled rows: fetch_id, url, page_id, category, features[14], fetched_at, landed_at."""
    r = with_reason(pages, labeled=False).where(F.col("reason").isNull())
    return r.select(
        "fetch_id",
        unquote("url").alias("url"),
        "page_id",
        unquote("category").alias("category"),
        features_array([F.col(c) for c in FEATURES]).alias("features"),
        "fetched_at",
        "landed_at",
        *keep,
    )


def quarantine_unlabeled(pages: DataFrame) -> DataFrame:
    """Invalid crawled rows with the first rule they break."""
    r = with_reason(pages, labeled=False).where(F.col("reason").isNotNull())
    return r.select("fetch_id", unquote("url").alias("url"), "page_id", "landed_at", "reason")


def quarantine_labeled(pages: DataFrame) -> DataFrame:
    """Invalid judged rows with the first rule they break."""
    r = with_reason(pages, labeled=True).where(F.col("reason").isNotNull())
    return r.select(unquote("url").alias("url"), "page_id", "fetched_at", "reason")


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and raw feature column: rows, ``?`` marks, junk values and nulls.

    One aggregation pass per table computes all 14 x 3 counts; the single
    result row is then unpivoted, so no per-feature scan is needed.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in FEATURES:
            v = F.col(c)
            missing = unquote(v) == F.lit("?")
            aggs += [
                F.count_if(v.isNotNull() & missing).alias(f"{c}__missing"),
                F.count_if(v.isNotNull() & ~missing & ~number_is_valid(v)).alias(f"{c}__invalid"),
                F.count_if(v.isNull()).alias(f"{c}__nulls"),
            ]
        one = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"{c}__missing").alias("missing"),
                        F.col(f"{c}__invalid").alias("invalid"),
                        F.col(f"{c}__nulls").alias("nulls"),
                    )
                    for c in FEATURES
                ]
            )
        ).alias("s")
        parts.append(
            one.select(F.lit(name).alias("table_name"), "rows", stacked).select(
                "table_name",
                F.col("s.feature").alias("feature"),
                "rows",
                F.col("s.missing").alias("missing"),
                F.col("s.invalid").alias("invalid"),
                F.col("s.nulls").alias("nulls"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(pages: DataFrame, report_cols: Sequence[str]) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their copy count.

    Grouping treats NULLs as equal, so this is a plain aggregation on all
    columns with map-side partial counts.
    """
    cols = pages.columns
    g = pages.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select(*report_cols, "copies")
