"""Find passages of evaluation items in documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document holds a window
only if it holds each of its words, so joining on one of them loses nothing:
the necessary prefix of an exact containment is one token.  Taking the
window's rarest word in the corpus keeps the candidates few.  The word's place
in the window fixes where the window would start in the document; starts
outside the document are dropped, and the words from there are compared.

The documents are never shuffled: the windows, one block of bounded size at a
time, are sent to them.

Null and empty texts have no words, hit nothing and are never contaminated.
Items without words have no windows.  Items with the same id count once; an
item without id marks words but is not listed.  Repeated documents each get
their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import blocks, kept, table, words

_KEY = ("_k1", "_k2")


def _union(parts: list[DataFrame], otherwise: DataFrame) -> DataFrame:
    out = parts[0] if parts else otherwise.limit(0)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of ``length`` words with the ids of their items; shorter items are one window."""
    cut = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - length + 1))
    each = cut.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items"))


def _anchored(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the word that the fewest places in the corpus hold, and its first offset."""
    used = kept(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = [spoken.join(block, "word").groupBy("word").agg(F.count("*").alias("n")) for block in blocks(used)]
    common = _union(counts, used.withColumn("n", F.lit(0).cast("long")))
    place = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at"))
    chosen = place.join(common, "word", "left").groupBy("window", "items").agg(rarest.alias("r"))
    return chosen.select("window", "items", F.col("r.word").alias("anchor"), F.col("r.at").alias("offset"))


def _keyed(docs: DataFrame) -> DataFrame:
    """A 128-bit key of id and text; rows that share it have the same result."""
    hashes = [F.xxhash64("doc_id", "text").alias(_KEY[0]), F.xxhash64("text", "doc_id", F.lit(1)).alias(_KEY[1])]
    return docs.select("*", *hashes)


def _covered(spans: Column) -> Column:
    """How many places a sorted array of (start, length) covers."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def find_items(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """(key, n_hit, items) for the documents that hold a window; items are sorted as strings."""
    windows = kept(_anchored(docs, item_windows(items, length)), "windows")
    spoken = _keyed(docs.select("doc_id", "text")).select(*_KEY, words(F.col("text")).alias("w"))
    places = spoken.select(*_KEY, "w", F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    fits = (F.col("word") == F.col("anchor")) & (start >= 0) & (start + F.size("window") <= F.size("w"))
    same = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = [
        places.join(block, fits & same).select(*_KEY, F.struct(start.alias("start"), F.size("window").alias("length")).alias("span"), "items")
        for block in blocks(windows)
    ]
    empty = spoken.select(*_KEY, F.struct(F.lit(0).alias("start"), F.lit(0).alias("length")).alias("span"), F.array(F.lit("")).alias("items"))
    hits = _union(found, empty).groupBy(*_KEY).agg(F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
    return hits.select(*_KEY, _covered(F.col("spans")).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside windows), items found, and whether it is contaminated.

    It is when at least a twentieth of its words are hit.
    """
    found = kept(find_items(docs, items, length), "item-hits")
    sized = _keyed(docs.select("doc_id", "text")).select("doc_id", *_KEY, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sized.join(found, list(_KEY), "left").select(
        "doc_id",
        *_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, items, length).where("contaminated").select(*_KEY).distinct()
    return _keyed(docs.drop(*_KEY)).join(kept(bad, "contaminated"), list(_KEY), "left_anti").drop(*_KEY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark items, in windows of 13 words."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
