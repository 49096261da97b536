"""Repeatable train/validation/test split by a seeded hash of the row key.

The split depends only on the key and the seed, never on partitioning or
row order, so all rows of one url land in the same split and a rerun on
the same data reproduces it exactly.  It is a narrow projection: no
shuffle, no sampling job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import split_hash
from verdant.schema import DEFAULT_SEED, SPLITS, TRAIN_SHARE, VALIDATION_SHARE


def split_of(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    u = split_hash(key, seed)
    return (
        F.when(u < F.lit(TRAIN_SHARE), F.lit("train"))
        .when(u < F.lit(TRAIN_SHARE + VALIDATION_SHARE), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def assign_split(df: DataFrame, key: str = "url", seed: int = DEFAULT_SEED) -> DataFrame:
    return df.withColumn("split", split_of(key, seed))


def split_assignment(clean: DataFrame, key: str = "url", seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per distinct key with its split."""
    return clean.select(key).distinct().withColumn("split", split_of(key, seed))


def split_counts(split_rows: DataFrame) -> DataFrame:
    """rows, positives, negatives per split; every split appears, empty ones with zeros.

    The per-split counts are one partial aggregation; the three split
    names are a literal table joined on the aggregated rows only.
    """
    counts = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    spark = split_rows.sparkSession
    names = spark.createDataFrame(
        [(s,) for s in SPLITS], T.StructType([T.StructField("split", T.StringType(), False)])
    )
    return names.join(F.broadcast(counts), "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )
