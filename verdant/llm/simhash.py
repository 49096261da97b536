"""Near-duplicate documents by SimHash, found by meeting in the middle.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set.  Two fingerprints that differ in at most 2r bits both lie
within r bits of some value between them.  So every distinct fingerprint emits
all values within r bits of itself, and a shuffle on these values brings close
fingerprints together.  All that meet at a value differ in at most 2r bits,
so linking each to the smallest of them keeps groups whole without forming
all pairs.  Most fingerprints are close to no other; those that share too few
bits with any other are left out before.

Copies share a fingerprint and count as one node, however many there are.
Texts without words (null, empty, blank) have fingerprint zero and are linked
like any other.  Fewer words than a shingle holds make one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.common import OWN_ROW, ROW, kept, table, with_row_ids
from verdant.llm.components import connected

SEED = 42
#: Hashes are counted in blocks of so many, to bound memory on very long texts.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text, as a signed number."""
    # bytes.lower and bytes.split know ASCII only: A-Z, and the six blank characters.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, shingle: int) -> DataFrame:
    """(key, fp) for every row of ``docs`` (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=[key, "fp"])

    return docs.select(key, "text").mapInArrow(run, f"{key} long, fp long")


def _signed(bits: int) -> int:
    return int(np.uint64(bits).astype(np.int64))


def with_company(prints: DataFrame, max_bits: int) -> DataFrame:
    """The distinct values of ``fp`` that may have another within ``max_bits`` bits.

    Cut into ``max_bits + 2`` blocks, two values so close have at least two
    blocks in common.  So values that share no two blocks with another go.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    parts = [F.col("fp").bitwiseAND(F.lit(_signed(a | b))) for a, b in combinations(blocks, 2)]
    each = prints.select("fp").distinct().select("fp", F.explode(F.array(*parts)).alias("part"))
    same = Window.partitionBy("part")
    ends = each.select("fp", F.min("fp").over(same).alias("low"), F.max("fp").over(same).alias("high"))
    return ends.where("low <> high").select("fp").distinct()


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` with at most ``max_bits`` differing bits."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides walk half of it")
    flips = [c for n in range(max_bits // 2 + 1) for c in combinations(range(64), n)]
    masks = [_signed(sum(1 << b for b in c)) for c in flips]
    around = with_company(prints, max_bits).withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    met = around.select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))
    lowest = met.withColumn("low", F.min("fp").over(Window.partitionBy("value"))).where("fp <> low")
    return lowest.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("low"))) <= max_bits).select(F.col("fp").alias("a"), F.col("low").alias("b"))


def groups(prints: DataFrame, key: str, max_bits: int) -> DataFrame:
    """``prints`` (key, fp) with component: the smallest key that is reachable over links."""
    least = prints.groupBy("fp").agg(F.min(key).alias("least"))
    roots = least.join(connected(close_links(prints, max_bits)).withColumnRenamed("node", "fp"), "fp", "left")
    roots = roots.withColumn("root", F.coalesce("root", "fp"))
    lowest = roots.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(roots.select("fp", "root").join(lowest, "root").select("fp", "component"), "fp")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the first row stays.  All columns are kept."""
    rows = with_row_ids(docs.withColumnRenamed(ROW, OWN_ROW))
    found = groups(kept(fingerprints(rows, ROW, shingle), "prints"), ROW, max_bits)
    return rows.join(found.where(F.col(ROW) == F.col("component")).select(ROW), ROW, "left_semi").drop(ROW).withColumnRenamed(OWN_ROW, ROW)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group of fingerprints linked at two bits or fewer."""
    prints = kept(fingerprints(table(spark, data_dir, "documents"), "doc_id", 3), "prints")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return groups(prints, "doc_id", 2).select("doc_id", hexed, F.col("component").alias("component_id"))
