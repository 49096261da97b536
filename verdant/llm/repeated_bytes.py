"""Remove long byte strings that occur more than once, by bucket-pointer refinement.

As in a suffix array, positions with equal strings share a bucket.  A bucket is
named, not numbered: the name of 2h bytes at a position is made of the h-byte
names there and h bytes later, and every doubling reuses the names of the last.
Equal strings so get equal names in every task, without a sort of all suffixes.

1. *Initial buckets.*  Every window of ``length`` bytes points to the least
   ``GRAM``-byte name inside it.  Neighbouring windows mostly point to the same
   place and form a run.  Equal windows point to equal grams, so runs whose gram
   occurs once hold no repeated window and are dropped.
2. *Runs.*  The names of a run's first and last window cover the whole run.
   Runs that agree in both are repeated as a whole.
3. *Windows.*  Only buckets that still hold different runs are refined window by
   window, with one run of each kind.

Names have 64 bits, and two places count as equal when two names agree (that of
the gram and that of the run or window).  Work grows with the text, and copies
are counted before they are shuffled: no step pairs up the members of a bucket.

Null texts are empty.  Texts shorter than ``length`` hold no window and stay
whole.  Repeated rows repeat each other's text, so all of them lose it.
Matches never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import ROW, kept, table, with_row_ids

#: Windows named at a time, to bound memory on very long texts.
SEGMENT = 1 << 15
#: Low bits of a gram's name that give way to its position, so that the first of equal grams wins.
PLACE = np.uint64((1 << 17) - 1)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(42).integers(0, 2**64, 256, dtype=np.uint64)


def _pair(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Name of a string from the names of its front and of its end, which may overlap."""
    name = first * _ODD
    name += later
    name ^= name >> np.uint64(32)
    name *= _MIX
    name ^= name >> np.uint64(29)
    return name


def _lengthen(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """Names of ``want`` bytes at every position, from those of ``have`` bytes."""
    while have < want:
        step = min(have, want - have)
        names = _pair(names[:-step], names[step:])
        have += step
    return names


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys."""
    padded = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _gram(length: int) -> int:
    return max(1, length * 16 // 25)


def runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(begin, size, bucket, whole) of all runs of windows, in parts."""
    data, gram = np.frombuffer(text, np.uint8), _gram(length)
    for at in range(0, len(data) - length + 1, SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        grams = _lengthen(_BYTES[part], 1, gram)
        windows = _lengthen(grams, gram, length)
        points = _least(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & PLACE
        first = np.flatnonzero(np.diff(points, prepend=points[0] + np.uint64(1)))
        last = np.append(first[1:], len(points)) - 1
        yield at + first, last - first + 1, grams[points[first].astype(np.int64)].view(np.int64), _pair(windows[first], windows[last]).view(np.int64)


def _runs_of(docs: DataFrame, key: str, length: int, located: bool) -> DataFrame:
    """The runs of all documents; only their buckets unless ``located``."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, begin int, size int, bucket long, whole long" if located else "bucket long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("data")):
                for begin, size, bucket, whole in runs(text.as_py(), length):
                    columns = [pa.array(bucket)]
                    if located:
                        owner = batch.column(key).take(pa.array(np.full(len(begin), row)))
                        columns = [owner, pa.array(begin.astype(np.int32)), pa.array(size.astype(np.int32)), *columns, pa.array(whole)]
                    yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    long_enough = docs.where(F.octet_length("text") >= length)
    return long_enough.select(key, F.col("text").cast("binary").alias("data")).mapInArrow(run, schema)


def _windows_of(docs: DataFrame, unsettled: DataFrame, key: str, length: int) -> DataFrame:
    """A row for every window of the unsettled runs: key, begin, bucket, name, single."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, begin int, bucket long, name long, single boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, asked) in enumerate(zip(batch.column("data"), batch.column("runs"))):
                data = np.frombuffer(text.as_py(), np.uint8)
                for one in asked.as_py():
                    begin, size = one["begin"], one["size"]
                    names = _lengthen(_lengthen(_BYTES[data[begin : begin + size + length - 1]], 1, _gram(length)), _gram(length), length)
                    owner = batch.column(key).take(pa.array(np.full(size, row)))
                    places = pa.array(np.arange(begin, begin + size, dtype=np.int32))
                    rest = [pa.array(np.full(size, one["bucket"])), pa.array(names.view(np.int64)), pa.array(np.full(size, one["single"]))]
                    yield pa.RecordBatch.from_arrays([owner, places, *rest], names=[f.split()[0] for f in schema.split(", ")])

    # A document's own runs are no more than its bytes.
    per_text = unsettled.groupBy(key).agg(F.collect_list(F.struct("begin", "size", "bucket", "single")).alias("runs"))
    return docs.select(key, F.col("text").cast("binary").alias("data")).join(per_text, key).mapInArrow(run, schema)


def repeated_windows(docs: DataFrame, key: str, length: int) -> DataFrame:
    """(key, begin, size): runs of window starts whose ``length`` bytes start at another place too.

    ``key`` must be unique and not null.
    """
    # Stored first, so that Spark can split a bucket with very many runs when it joins them.
    buckets = kept(_runs_of(docs, key, length, False).groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    found = kept(_runs_of(docs, key, length, True).join(buckets, "bucket", "left_semi"), "runs")
    kinds = kept(found.groupBy("bucket", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(key, "begin", "size")).alias("one")), "run-kinds")
    settled = found.join(kinds.where("n > 1"), ["bucket", "whole"], "left_semi").select(key, "begin", "size")
    mixed = kinds.groupBy("bucket").count().where("count > 1").select("bucket")
    unsettled = kinds.join(mixed, "bucket", "left_semi").select("one.*", "bucket", (F.col("n") == 1).alias("single"))
    windows = kept(_windows_of(docs, unsettled, key, length), "windows")
    again = windows.groupBy("bucket", "name").count().where("count > 1").select("bucket", "name")
    refined = windows.where("single").join(again, ["bucket", "name"], "left_semi")
    return settled.union(refined.select(key, "begin", F.lit(1).alias("size")))


def _merged(found: list[dict] | None, length: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for one in sorted(found or [], key=lambda one: one["begin"]):
        begin, end = one["begin"], one["begin"] + one["size"] + length - 1
        if spans and begin <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((begin, end))
    return spans


def cut_repeats(docs: DataFrame, key: str, length: int = 400) -> DataFrame:
    """Every document's remaining bytes: (key, n_bytes, removed, remaining).

    ``removed`` lists the byte ranges taken out, end exclusive.  A cut may fall
    inside a character, so ``remaining`` is binary.  ``key`` must be unique and
    not null; use ``remove_repeats`` for documents without such a column.
    """
    kind = docs.schema[key].dataType.simpleString()
    per_text = repeated_windows(docs, key, length).groupBy(key).agg(F.collect_list(F.struct("begin", "size")).alias("found"))
    texts = docs.select(key, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    schema = pa.schema([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), ("remaining", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("data"), batch.column("found")):
                data, spans = text.as_py(), _merged(found.as_py(), length)
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"n_bytes": len(data), "removed": [{"begin": a, "end": b} for a, b in spans], "remaining": rest})
            made = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column(key), *made.columns], names=[key, *schema.names])

    return texts.join(per_text, key, "left").mapInArrow(run, f"{key} {kind}, n_bytes long, removed array<struct<begin: int, end: int>>, remaining binary")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with repeated bytes cut from ``text``; what is left of a character that a cut splits becomes U+FFFD.

    All other columns stay, except ``_row`` and ``_text``, which are used here.
    """
    rows = with_row_ids(docs)
    cut = cut_repeats(rows, ROW, length).select(ROW, F.make_valid_utf8(F.col("remaining").cast("string")).alias("_text"))
    return rows.join(cut, ROW).withColumn("text", F.col("_text")).drop(ROW, "_text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of 400 bytes, and a digest of what remains."""
    cut = cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))
