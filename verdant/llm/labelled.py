"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not learned from, so that a sample's size is bounded.  They are scored like any other.
LONGEST = 50_000


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key, written as text, leaves the remainder ``fold``; false for a null key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each class among the ``usable`` labels.

    Documents are drawn by a hash of their id.  Ids with contradicting labels
    are left out, and a repeated id counts once.
    """
    clear = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("y2"))
    clear = clear.where("y = y2").select("doc_id", "y", F.xxhash64("doc_id").alias("order"))
    drawn = [clear.where(F.col("y") == y).orderBy("order", "doc_id").limit(per_class) for y in (0, 1)]
    texts = docs.where(F.length("text").between(1, LONGEST)).select("doc_id", "text")
    found = texts.join(F.broadcast(drawn[0].union(drawn[1]).select("doc_id", "y")), "doc_id")
    rows = found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("y").alias("y")).orderBy("doc_id").toArrow()
    return rows["text"].to_pylist(), rows["y"].to_pylist()
