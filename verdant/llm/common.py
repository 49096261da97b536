"""Helpers shared by the training-data operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import fresh_folder

#: Blank characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

ROW = "_row"
#: Where an operator keeps a column of the documents that is called like its own row numbers.
OWN_ROW = "_own_row"

#: Broadcast at most so many windows or words at a time, about 60 MB; more are sent in further blocks.
BLOCK_ROWS = 200_000


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents with a stored unique number per row, since their own ids may repeat or be null."""
    return kept(docs.drop(ROW).withColumn(ROW, F.monotonically_increasing_id()), "rows")


def count_words(text: Column) -> Column:
    """How many runs of non-blank characters a text holds; 0 for null."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and all characters beyond ASCII."""
    parts = F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def blocks(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` in parts that are safe to broadcast."""
    n = -(-df.count() // BLOCK_ROWS)
    for i in range(n):
        yield F.broadcast(df if n == 1 else df.where(F.pmod(F.xxhash64(*df.columns[:1]), F.lit(n)) == i))
