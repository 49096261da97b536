"""Mix document sources to target weights, with a cap on repetition.

A source's target is its share of the word budget by weight.  No source may
be repeated more than ``max_epochs`` times: sources above that cap are
clamped to it and the excess is shared among the others by weight, until none
is above (water-filling).  A source whose target is 1.3 times its size gives
every document once, plus documents in a seeded random order until the
remaining 0.3 are reached.  The document at that point gives only the words
still missing, so every target is met to the word.

Null or empty texts have size 0 and give nothing.  A null source is a source
of its own, ordered last.  Repeated rows count each on their own.  Extra
columns are kept, unless they carry the name of a column that is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.common import count_words, kept, table

#: The random order is cut into so many bins per source; only the bin where a target is reached is sorted.
BINS = 1 << 16
ADDED = ("size", "source_size", "target", "taken")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    size = count_words(F.col("text"))
    return docs.drop(*ADDED).withColumn("size", size).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "source", "size"))


def _bin() -> Column:
    return F.shiftrightunsigned("_order", 48)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_epochs: float) -> DataFrame:
    """One row per source of ``sizes`` (source, source_size) with its target in words.

    Sources take ``weights`` in turn, by code point, null last.  Windows over
    the whole input are safe here: it has one narrow row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("_rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    filling = everything.orderBy("_full_at", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    emptying = everything.orderBy("_full_at", "_rank").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        ranked.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * budget)
        # The level that the sources from this one on would reach if all before it were full.
        .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_cap").over(filling), F.lit(0.0))) / F.sum("_weight").over(emptying))
        .withColumn("_water", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(everything))
    )
    target = F.least("_cap", F.coalesce(F.col("_water") * F.col("_weight"), F.col("_cap")))
    return level.select("source", "source_size", target.alias("target"))


def _cuts(sized: DataFrame, weights: Sequence[float], budget: float, max_epochs: float) -> DataFrame:
    """Per source: target, whole repetitions, words of the partial one, and the bin where that one ends."""
    bins = kept(sized.groupBy("source", _bin().alias("_bin")).agg(F.sum("size").alias("_words")), "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, budget, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_whole", whole.cast("long")).withColumn(
        "_part", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long")
    )
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_words")
    ends = (
        bins.withColumn("_before", before)
        .withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .where(F.col("_before") <= F.col("_part"))
        .groupBy("source", "source_size", "target", "_whole", "_part")
        .agg(F.max(F.struct("_bin", "_before")).alias("_end"))
    )
    return ends.select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_part", "_end.*").withColumnRenamed("_bin", "_cut")


def mix(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """The documents with size, source_size, target and taken (words the mix takes, repeats counted).

    ``budget`` is the size of the mix as a multiple of all words.
    """
    sized = _sized(docs, seed)
    cuts = kept(_cuts(sized, weights, budget, max_epochs), "mix-cuts")
    joined = sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    clear = joined.where(_bin() != F.col("_cut")).withColumn("_more", F.when(_bin() < F.col("_cut"), F.col("size")).otherwise(0))
    in_order = Window.partitionBy("source").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("_part") - F.col("_before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    edge = joined.where(_bin() == F.col("_cut")).withColumn("_more", F.greatest(F.lit(0), F.least("size", missing)))
    taken = (F.col("_whole") * F.col("size") + F.col("_more")).cast("long")
    mixed = clear.unionByName(edge).withColumn("taken", taken)
    return mixed.drop("_order", "_source", "_whole", "_part", "_cut", "_before", "_more")


def repeated(mixed: DataFrame) -> DataFrame:
    """The text of a mix: a row per repetition, numbered by ``epoch`` from 1; a partial one has its first words only."""
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank_start = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    first = F.array_join(F.slice(pieces, F.lit(1), (words + blank_start).cast("int")), "")
    epochs = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(epochs))
    return rows.withColumn("text", F.when(words < F.col("size"), first).otherwise(F.col("text")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 by turns, one and a half times all words, at most two epochs."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2.0).select("doc_id", *ADDED)
