"""Ingestion of landed delimited files, one row per physical line.

Each line is split on every tab; quotes give no protection, so a tab
inside a quoted field makes the line ragged and it is rejected.  Line 0 of
every file is its header.  One trailing carriage return is removed and
blank lines are ignored.  A data line is accepted when it has exactly the
file's field count (19 labelled, 18 unlabelled) and its category, 14
features and (labelled) label are valid; otherwise it goes to quarantine
with the first rule it breaks.  Everything is a per-line projection:
ingestion never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import (
    category_is_valid,
    label_is_valid,
    label_value,
    number_value,
    unquote,
)
from verdant.operators.cleaning import (
    BAD_LABEL,
    BAD_NUMBER,
    FIELD_COUNT,
    MISSING_CATEGORY,
    features_are_valid,
)
from verdant.schema import CATEGORY_FIELD, FEATURES, FIRST_FEATURE_FIELD, LABELED_FIELDS, UNLABELED_FIELDS

TRAIN = "train"
TEST = "test"


def file_kind(file_name: str | Column) -> Column:
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(f.contains("/train-"), F.lit(TRAIN)).when(f.contains("/test-"), F.lit(TEST))


def _field(j: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(j + 1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines with kind and their tab-split fields.

    A header has ``line_no`` 0; the other lines need no exact number.
    """
    raw = F.col("line")
    text = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return (
        lines.withColumn("kind", file_kind("file_name"))
        .withColumn("text", text)
        .where((F.col("line_no") != 0) & (F.col("text") != F.lit("")) & F.col("kind").isNotNull())
        .withColumn("fields", F.split(F.col("text"), "\t", -1))
    )


def _reason() -> Column:
    expected = F.when(F.col("kind") == TRAIN, F.lit(len(LABELED_FIELDS))).otherwise(
        F.lit(len(UNLABELED_FIELDS))
    )
    feats = [_field(FIRST_FEATURE_FIELD + j) for j in range(len(FEATURES))]
    label = _field(len(LABELED_FIELDS) - 1)
    return (
        F.when(F.size("fields") != expected, F.lit(FIELD_COUNT))
        .when(~category_is_valid(_field(CATEGORY_FIELD)), F.lit(MISSING_CATEGORY))
        .when(~features_are_valid(feats), F.lit(BAD_NUMBER))
        .when((F.col("kind") == TRAIN) & ~label_is_valid(label), F.lit(BAD_LABEL))
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with the first rule they break (NULL when accepted)."""
    return data_lines(lines).withColumn("reason", _reason())


def _accepted_columns(labeled: bool) -> list[Column]:
    cols = [
        "line_id",
        unquote(_field(0)).alias("url"),
        unquote(_field(CATEGORY_FIELD)).alias("category"),
        F.array(*[number_value(_field(FIRST_FEATURE_FIELD + j)) for j in range(len(FEATURES))]).alias(
            "features"
        ),
    ]
    if labeled:
        cols.append(label_value(_field(len(LABELED_FIELDS) - 1)).alias("label"))
    return cols


def accepted_labeled(checked: DataFrame) -> DataFrame:
    """line_id, url, category, features, label of accepted labelled lines."""
    ok = checked.where(F.col("reason").isNull() & (F.col("kind") == TRAIN))
    return ok.select(*_accepted_columns(True))


def accepted_unlabeled(checked: DataFrame) -> DataFrame:
    """line_id, url, category, features of accepted unlabelled lines."""
    ok = checked.where(F.col("reason").isNull() & (F.col("kind") == TEST))
    return ok.select(*_accepted_columns(False))


def accepted_all(checked: DataFrame) -> DataFrame:
    """Accepted lines of both kinds: line_id, kind, url, category, features, label (NULL for test)."""
    ok = checked.where(F.col("reason").isNull())
    label = F.when(F.col("kind") == TRAIN, label_value(_field(len(LABELED_FIELDS) - 1)))
    return ok.select(
        "line_id",
        "kind",
        *_accepted_columns(False)[1:],
        label.cast("int").alias("label"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, reason of every rejected data line."""
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def file_counts(lines: DataFrame) -> DataFrame:
    """Per file: kind, data lines, accepted and rejected counts (data = accepted + rejected)."""
    checked = checked_lines(lines)
    files = lines.select("file_name").distinct().withColumn("kind", file_kind("file_name"))
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "accepted", "rejected")],
    )
