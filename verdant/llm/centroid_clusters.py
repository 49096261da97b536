"""Group vectors around centroids (k-means) in exact integer arithmetic.

Every vector is stored with its leading coordinates along the principal axes
of the table and the length of what those leave out.  The distance between the
leading coordinates plus the squared difference of the two rests never exceeds
the true distance, so most centroids are ruled out without looking at all
components.  The others are measured in integers, which makes the result equal
to that of a full search, whatever the axes and the partitioning.

Each round is one pass over the stored table.  Only the centroids and the sums
of their vectors reach the Spark driver, and both have a fixed size.

Vectors that are null, have another number of components, or hold null or
non-finite components take no part; nor do those with a component of
``LARGEST`` or more, whose distances would not fit in 64 bits.  Repeated rows
count each time.  Ties go to the smaller centroid number.  With fewer vectors
than centroids, every vector starts one.  An empty table gives an empty result.
Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import kept, table

#: Bound on integer components: 64 squared differences below 2^56 add up to less than 2^62.
LARGEST = 1 << 27
#: Principal axes whose coordinates are stored.
AXES = 16
#: Share of the squared lengths allowed for rounding in the lower bound, far above what doubles lose.
SLACK = 1e-9


def integer_vectors(vectors: DataFrame, key: str, vector: str, size: int, factor: int) -> DataFrame:
    """(id, x): ``floor(factor * component)`` of every vector that takes part."""
    scaled = lambda v: v.cast("double") * F.lit(float(factor))
    fits = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(scaled(v)) < LARGEST), F.lit(False)))
    whole = vectors.where((F.size(vector) == size) & fits)
    return whole.select(F.col(key).alias("id"), F.transform(vector, lambda v: F.floor(scaled(v)).cast("long")).alias("x"))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    """Add up (i, v) rows of all tasks by position."""
    total = np.zeros(size, kind)
    for row in parts.groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[row["i"]] = row["v"]
    return total


def _principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and the leading principal axes, as columns, from one pass."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([_matrix(batch, "x").astype(float), np.ones(batch.num_rows)])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["i", "v"])

    total = _summed(vectors.select("x").mapInArrow(moments, "i int, v double"), (size + 1) ** 2, float).reshape(size + 1, size + 1)
    rows = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / rows
    return mean, np.linalg.eigh(total[:-1, :-1] / rows - np.outer(mean, mean))[1][:, ::-1][:, :AXES]


def _rotated(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates and the length of the rest."""
    centred = x - mean
    lead = centred @ axes
    return lead, np.linalg.norm(centred - lead @ axes.T, axis=1)


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the exact squared distance, per row."""
    c_lead, c_rest = _rotated(centroids, mean, axes)
    lengths = (lead**2).sum(axis=1)[:, None] + (c_lead**2).sum(axis=1)
    bound = lengths - 2 * lead @ c_lead.T + (rest[:, None] - c_rest) ** 2
    bound -= SLACK * (lengths + rest[:, None] ** 2 + c_rest**2) + SLACK
    label = bound.argmin(axis=1)
    best = ((x - centroids[label]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, number] <= best) & (label != number))
        distance = ((x[left] - centroid) ** 2).sum(axis=1)
        closer = (distance < best[left]) | (distance == best[left]) & (number < label[left])
        label[left[closer]], best[left[closer]] = number, distance[closer]
    return label, best


def cluster(vectors: DataFrame, key: str, vector: str, size: int = 64, clusters: int = 8, rounds: int = 10, factor: int = 1024, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of every vector that takes part, and the final centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256 with the seed.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, key, vector, size, factor)
    id_type = whole.schema["id"].dataType.simpleString()
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([row["x"] for row in whole.orderBy(draw, "x").limit(clusters).collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long"), []
    mean, axes = _principal_axes(whole, size)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead, rest = _rotated(_matrix(batch, "x"), mean, axes)
                lead = pa.ListArray.from_arrays(np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32), lead.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lead, pa.array(rest)], names=["id", "x", "lead", "rest"])

    stored = kept(whole.mapInArrow(rotate, f"id {id_type}, x array<long>, lead array<double>, rest double"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch, "x")
        return x, *nearest(x, _matrix(batch, "lead"), batch.column("rest").to_numpy(), centroids, mean, axes)

    def sums_for(centroids: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    x, label, _ = assigned(batch, centroids)
                    np.add.at(total, label, np.column_stack([x, np.ones(len(x), np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["i", "v"])

        return sums

    for _ in range(rounds):
        parts = stored.select("x", "lead", "rest").mapInArrow(sums_for(centroids), "i int, v long")
        total = _summed(parts, centroids.size + len(centroids), np.int64).reshape(-1, size + 1)
        filled = total[:, -1] > 0
        centroids = np.where(filled[:, None], total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, number, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return kept(stored.mapInArrow(label, f"id {id_type}, cluster int, distance long"), "clusters"), centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, its distance, and the spread and digest of the cluster."""
    found, centroids = cluster(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    spread = {row["cluster"]: row["spread"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(number, total, sum(spread.values()), digest[number]) for number, total in spread.items()]
    # One row per cluster.
    about = F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.withColumnRenamed("id", "vec_id").join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
