"""Prepare a training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as a table of its
own, so a lost executor never costs more than the stage that runs.  The last
one returns the mix: a row per document with how many of its words are taken.

Null and empty texts are scored and kept or dropped like any other; they repeat
no line, but count as near-duplicates of each other, so one of them stays at
most.  Of repeated rows and ties the first row stays.  An empty table gives an
empty mix.  Further columns of the documents are kept up to the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import kept, table
from verdant.llm.decontamination import remove_contaminated
from verdant.llm.line_dedup import remove_repeated_lines
from verdant.llm.mixing import mix
from verdant.llm.quality import learned_quality, remove_poor_documents
from verdant.llm.simhash import keep_one_of_each


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return remove_poor_documents(docs, learned_quality(spark, table(spark, data_dir, "documents"), data_dir))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line repeats."""
    left = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"), 13)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Decide how much of each document the mix takes."""
    return mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2.0)


STAGES = [
    ("quality", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
