"""Category dictionary, one-hot encoding and standardisation.

The encoded vector of a row holds K category indicators (dictionary order)
followed by the 14 numeric features.  The dictionary (K strings), and the
per-position means and standard deviations, are small model parameters:
they are computed by one aggregation each and then applied as literal
column expressions, so encoding and scaling are narrow, codegen-friendly
projections with no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import col
from verdant.schema import FEATURES


@dataclass(frozen=True)
class Dictionary:
    """Categories in indicator order (ascending code points), and the numeric features behind them."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...] = tuple(FEATURES)

    @property
    def size(self) -> int:
        return len(self.categories)

    def names(self) -> list[str]:
        """Names of all encoded positions: indicators, then features."""
        return [f"category:{c}" for c in self.categories] + list(self.numbers)

    @property
    def dim(self) -> int:
        return self.size + len(self.numbers)


def dictionary_table(clean: DataFrame) -> DataFrame:
    """category, idx, rows: the distinct categories numbered 0..K-1 by code point.

    The window runs over the K aggregated rows only, never over the input.
    """
    counts = clean.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("category")
    return counts.select(
        "category", (F.row_number().over(w) - 1).cast("int").alias("idx"), "rows"
    )


def fit_dictionary(clean: DataFrame) -> Dictionary:
    """Collect the distinct categories, which become the positions of the encoded vectors."""
    rows = clean.select("category").distinct().collect()
    return Dictionary(tuple(sorted(r["category"] for r in rows)))


def indicators(category: str | Column, dictionary: Dictionary) -> list[Column]:
    c = col(category)
    return [
        F.when(c == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in dictionary.categories
    ]


def encode(
    df: DataFrame,
    dictionary: Dictionary,
    category: str = "category",
    features: str = "features",
    out: str = "features",
) -> DataFrame:
    """Add the dense encoded vector: K indicators then the numbers.

    A category outside the dictionary gets all-zero indicators; ``unseen``
    flags such rows.
    """
    ind = indicators(category, dictionary)
    nums = [F.col(features)[j] for j in range(len(dictionary.numbers))]
    known = F.col(category).isin(*dictionary.categories) if dictionary.size else F.lit(False)
    return df.withColumn("unseen", ~F.coalesce(known, F.lit(False))).withColumn(
        out, F.array(*ind, *nums)
    )


@dataclass(frozen=True)
class Statistics:
    """Per-position mean and sample standard deviation of encoded vectors."""

    names: tuple[str, ...]
    mean: tuple[float | None, ...]
    std: tuple[float | None, ...]
    rows: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("pos", T.IntegerType(), False),
                T.StructField("name", T.StringType(), False),
                T.StructField("mean", T.DoubleType(), True),
                T.StructField("std", T.DoubleType(), True),
            ]
        )
        data = [(i, n, m, s) for i, (n, m, s) in enumerate(zip(self.names, self.mean, self.std))]
        return spark.createDataFrame(data, schema)


def fit_statistics(df: DataFrame, names: Sequence[str], vector: str = "features") -> Statistics:
    """One aggregation pass: avg and stddev_samp of every position, plus the row count."""
    x = F.col(vector)
    d = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(d):
        std = F.when(F.min(x[j]) == F.max(x[j]), F.stddev_samp(x[j]) * 0).otherwise(F.stddev_samp(x[j]))
        aggs += [F.avg(x[j]).alias(f"m{j}"), std.alias(f"s{j}")]
    row = df.agg(*aggs).collect()[0]
    return Statistics(
        tuple(names),
        tuple(row[f"m{j}"] for j in range(d)),
        tuple(row[f"s{j}"] for j in range(d)),
        int(row["n"]),
    )


def scaled_array(vector: str | Column, stats: Statistics) -> Column:
    """z = (x - mean) / std per position, 0.0 where std is 0 or NULL."""
    x = col(vector)
    out = []
    for j, (m, s) in enumerate(zip(stats.mean, stats.std)):
        if s is None or s == 0.0 or m is None:
            out.append(F.lit(0.0))
        else:
            out.append((x[j] - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*out) if out else F.array().cast("array<double>")


def scale(df: DataFrame, stats: Statistics, vector: str = "features", out: str = "scaled") -> DataFrame:
    return df.withColumn(out, scaled_array(vector, stats))


def category_moments(df: DataFrame, group: list[Column], numbers: int = len(FEATURES)) -> list:
    """Per group: rows, and mean, population variance, least and largest value of each number."""
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(numbers):
        aggs += [F.avg(x[j]).alias(f"m{j}"), F.var_pop(x[j]).alias(f"v{j}"), F.min(x[j]).alias(f"lo{j}"), F.max(x[j]).alias(f"hi{j}")]
    return df.groupBy(*group).agg(*aggs).collect()


def _combine(parts: list[tuple[int, float, float, float, float]]) -> tuple[float | None, float | None]:
    """Mean and sample std of a union of groups given (n, mean, population variance, least, largest) per group.

    Equal values have a std of exactly 0, which rounding in the means would hide.
    """
    n = sum(p[0] for p in parts)
    if n == 0:
        return None, None
    if min(p[3] for p in parts) == max(p[4] for p in parts):
        return parts[0][3], (0.0 if n > 1 else None)
    mean = sum(p[0] * p[1] for p in parts) / n
    m2 = sum(p[0] * p[2] + p[0] * (p[1] - mean) ** 2 for p in parts)
    return mean, (math.sqrt(m2 / (n - 1)) if n > 1 else None)


def fit_dictionary_and_statistics(
    clean: DataFrame, basis: Column | None = None, numbers: Sequence[str] = FEATURES
) -> tuple[Dictionary, Statistics]:
    """The category dictionary over all rows and the statistics over ``basis`` rows, in one pass.

    One aggregation per (category, in-basis) group yields its row count
    and the mean and variance of the 14 numbers; the driver merges the
    groups (Chan's parallel formulas).  An indicator's mean is n_k / n and
    its sample variance n_k (n - n_k) / (n (n - 1)), so the K indicator
    positions need no per-row work at all.
    """
    flag = (F.coalesce(basis, F.lit(False)) if basis is not None else F.lit(True)).alias("_in")
    rows = category_moments(clean.withColumn("_in", flag), [F.col("category"), F.col("_in")], len(numbers))
    categories = sorted({r["category"] for r in rows})
    dictionary = Dictionary(tuple(categories), tuple(numbers))
    return dictionary, combined_statistics([r for r in rows if r["_in"]], dictionary)


def statistics_by_category(df: DataFrame, dictionary: Dictionary) -> Statistics:
    """Statistics of the encoded vectors of ``df`` (dictionary indicators, then the 14 numbers).

    All categories that the dictionary lacks form one group, so there is at most one more than it has.
    """
    known = F.when(F.col("category").isin(*dictionary.categories), F.col("category"))
    moments = category_moments(df.withColumn("_known", known), [F.col("_known").alias("category")], len(dictionary.numbers))
    return combined_statistics(moments, dictionary)


def combined_statistics(rows: list, dictionary: Dictionary) -> Statistics:
    """Merge the moments of any groups of rows into the statistics of their union."""
    n = sum(r["n"] for r in rows)
    counts = {}
    for r in rows:
        counts[r["category"]] = counts.get(r["category"], 0) + r["n"]
    means: list[float | None] = []
    stds: list[float | None] = []
    for c in dictionary.categories:
        k = counts.get(c, 0)
        means.append(k / n if n else None)
        stds.append(math.sqrt(k * (n - k) / (n * (n - 1))) if n > 1 else None)
    for j in range(len(dictionary.numbers)):
        parts = [(r["n"], r[f"m{j}"], r[f"v{j}"], r[f"lo{j}"], r[f"hi{j}"]) for r in rows if r["n"] and r[f"m{j}"] is not None]
        m, s = _combine(parts)
        means.append(m)
        stds.append(s)
    return Statistics(tuple(dictionary.names()), tuple(means), tuple(stds), n)
