"""Prediction and evaluation operators.

``class_auc`` is the area under the ROC curve of hard 0/1 predictions,
which has one interior point: (TPR + TNR) / 2.  It needs only four
conditional counts, one partial aggregation.

``probability_auc`` is the exact trapezoid AUC of scores (ties count one
half).  Rows are first collapsed to one row per distinct score, so a hot
score value costs nothing, and the running count of negatives below each
score is a distributed prefix sum: distinct scores are cut into
quantile buckets, bucket totals (a small table) give each bucket's
offset, and the running sum inside a bucket is a window over that bucket
only.  No step sorts all rows in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.columns import col, dot, hard_class, sigmoid

# Distinct scores per bucket of the exact AUC's prefix sum.
AUC_BUCKET_ROWS = 2_000_000
MAX_AUC_BUCKETS = 4096


def predict(df: DataFrame, weights: Sequence[float], vector: str = "scaled") -> DataFrame:
    """Add margin = w.x and the hard class (1 when margin > 0)."""
    m = dot(vector, weights)
    return df.withColumn("margin", m).withColumn("prediction", hard_class(F.col("margin")))


def with_probability(df: DataFrame, margin: str = "margin") -> DataFrame:
    return df.withColumn("probability", sigmoid(F.col(margin)))


def class_auc_expr(tp: Column, fn: Column, fp: Column, tn: Column) -> Column:
    p = tp + fn
    n = tn + fp
    return F.when((p > 0) & (n > 0), (tp / p + tn / n) / F.lit(2.0))


def confusion(
    df: DataFrame, group_cols: Sequence[str] = (), prediction: str = "prediction", label: str = "label"
) -> DataFrame:
    """rows, tp, fn, fp, tn and class AUC per group (NULL AUC without both classes)."""
    p = F.col(prediction)
    y = F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    ]
    g = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return g.withColumn("auc", class_auc_expr(F.col("tp"), F.col("fn"), F.col("fp"), F.col("tn")))


def probability_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "probability",
    label: str = "label",
) -> DataFrame:
    """Exact ROC AUC of scores per group: P(score+ > score-) + 0.5 P(tie)."""
    groups = list(group_cols)
    ties = df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("neg"),
    )
    distinct = ties.count()
    buckets = min(MAX_AUC_BUCKETS, max(1, math.ceil(distinct / AUC_BUCKET_ROWS)))
    bucket = F.lit(0)
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = sorted(set(ties.approxQuantile(score, probs, 0.25 / buckets)))
        bucket = _bucket_index(F.col(score), edges)
    b = ties.withColumn("bucket", bucket)
    totals = b.groupBy(*groups, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    ow = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("bucket_neg").over(ow), F.lit(0.0)))
    iw = Window.partitionBy(*groups, "bucket").orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1
    )
    below = b.withColumn("neg_before", F.coalesce(F.sum("neg").over(iw), F.lit(0.0)))
    # The offsets table has one row per group and bucket, at most MAX_AUC_BUCKETS per group.
    joined = below.join(F.broadcast(offsets.select(*groups, "bucket", "offset")), [*groups, "bucket"])
    contrib = F.col("pos") * (F.col("offset") + F.col("neg_before") + F.lit(0.5) * F.col("neg"))
    aggs = [F.sum(contrib).alias("_wins"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")]
    out = joined.groupBy(*groups).agg(*aggs) if groups else joined.agg(*aggs)
    return out.select(
        *groups,
        F.when(
            (F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n"))
        ).alias("auc"),
    )


def binned_auc(df: DataFrame, score: str = "probability", label: str = "label", bins: int = 1000) -> float | None:
    """AUC from a histogram of at most ``bins`` equal-frequency score bins.

    Bin edges are approximate quantiles of the scores; each bin keeps only
    its positive and negative counts, and pairs inside one bin count one
    half.  Cost: one quantile sketch and one small aggregation.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = sorted(set(df.approxQuantile(score, probs, 1.0 / (4 * bins))))
    s = F.col(score)
    # Binary search over the sorted edges, expressed as a balanced CASE tree.
    idx = _bucket_index(s, edges)
    hist = (
        df.withColumn("bin", idx)
        .groupBy("bin")
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
        .orderBy("bin")
        .collect()
    )
    total_p = sum(r["pos"] for r in hist)
    total_n = sum(r["neg"] for r in hist)
    if total_p == 0 or total_n == 0:
        return None
    wins = 0.0
    neg_below = 0
    for r in hist:
        wins += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return wins / (total_p * total_n)


def _bucket_index(s: Column, edges: Sequence[float], lo: int = 0) -> Column:
    """Number of edges strictly below s, as a nested CASE of depth log2(len(edges))."""
    if not edges:
        return F.lit(lo)
    mid = len(edges) // 2
    return F.when(
        s > F.lit(edges[mid]), _bucket_index(s, edges[mid + 1 :], lo + mid + 1)
    ).otherwise(_bucket_index(s, edges[:mid], lo))


def calibration(df: DataFrame, probability: str = "probability", label: str = "label", bins: int = 10) -> DataFrame:
    """rows, mean probability and observed evergreen rate per probability bin."""
    p = F.col(probability)
    b = F.least(F.floor(p * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return (
        df.withColumn("bin", b)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg(F.col(label).cast("double")).alias("evergreen_rate"),
        )
    )


def candidate_margins(
    df: DataFrame, weight_sets: Sequence[Sequence[float]], vector: str = "scaled", label: str = "label"
) -> DataFrame:
    """grid_pos, label, margin: every row scored by every weight vector.

    One matrix product per Arrow batch scores a row against all candidates
    at once, instead of one generated expression per candidate.
    """
    w = np.array([list(ws) for ws in weight_sets], dtype=float)
    c_count, dim = w.shape

    def scores(batches):
        for b in batches:
            rows = b.num_rows
            if rows == 0:
                continue
            x = b.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(rows, dim)
            y = b.column("_y").to_numpy(zero_copy_only=False)
            margins = x @ w.T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.arange(c_count, dtype=np.int32), rows)),
                    pa.array(np.repeat(y, c_count).astype(np.int32)),
                    pa.array(margins.reshape(-1)),
                ],
                names=["grid_pos", label, "margin"],
            )

    return df.select(F.col(vector).alias("_x"), F.col(label).alias("_y")).mapInArrow(
        scores, f"grid_pos int, {label} int, margin double"
    )
