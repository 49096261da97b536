"""Grid search over (iterations, step size, batch fraction).

All 36 candidates come from one fused fit (see ``sgd.fit_grid``) and are
evaluated together: one pass over the validation rows computes, for every
candidate, its true positives and true negatives next to the class sizes.
Candidates are ranked by the integer TP * N + TN * P, which orders them
exactly as class AUC does, and ties go to the highest grid position.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.sgd import Fit, View, by_scaling, fit_sgd, standardised
from verdant.schema import DEFAULT_SEED, GRID_FRACTIONS, GRID_ITERATIONS, GRID_STEPS

SWEEP_PARAMS = ("numIterations", "stepSize", "miniBatchFraction")


@dataclass
class Candidate:
    grid_pos: int
    fit: Fit
    tp: int
    tn: int
    positives: int
    negatives: int

    @property
    def auc(self) -> float | None:
        if self.positives == 0 or self.negatives == 0:
            return None
        return (self.tp / self.positives + self.tn / self.negatives) / 2.0

    @property
    def rank_key(self) -> int:
        return self.tp * self.negatives + self.tn * self.positives


def count_hits(
    rows: DataFrame, weights: Sequence[Sequence[float]], views: Sequence[View], vector: str = "scaled", part: str | None = None
) -> np.ndarray:
    """(positives, negatives, true positives, true negatives) of every model on its view, in one pass.

    Each partition scores its rows against all models that share a scaling
    with one matrix product and emits 4 partial counts per model; a keyed sum
    adds them up.
    """
    w = np.array(weights, dtype=float)
    size = 4 * len(w)
    groups = by_scaling(views)

    def partial_counts(batches):
        out = np.zeros((len(w), 4), np.int64)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            positive = b.column("_y").to_numpy(zero_copy_only=False)[:, None] == 1
            of = b.column("_part").to_numpy(zero_copy_only=False)
            for scaling, ks in groups:
                members = np.column_stack([views[k].members(of) for k in ks])
                hit = standardised(x, scaling) @ w[ks].T > 0
                counts = [positive & members, ~positive & members, positive & members & hit, ~positive & members & ~hit]
                out[ks] += np.column_stack([c.sum(axis=0) for c in counts])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(out.ravel())], names=["i", "v"])

    chosen = rows.select(
        F.col(vector).alias("_x"), F.col("label").alias("_y"), (F.lit(0) if part is None else F.col(part).cast("int")).alias("_part")
    )
    total = np.zeros(size, np.int64)
    for r in chosen.mapInArrow(partial_counts, "i int, v long").groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[r["i"]] = r["v"]
    return total.reshape(-1, 4)


def evaluate_candidates(
    validation: DataFrame, fits: Sequence[Fit], vector: str = "scaled", views: Sequence[View] | None = None, part: str | None = None
) -> list[Candidate]:
    """Every candidate with its confusion counts on its view of the rows, by default all of them."""
    counts = count_hits(validation, [f.weights for f in fits], views or [View()] * len(fits), vector, part).tolist()
    return [Candidate(c, fit, tp, tn, p, n) for c, (fit, (p, n, tp, tn)) in enumerate(zip(fits, counts))]


def require_both_classes(candidates: Sequence[Candidate]) -> None:
    if not candidates or candidates[0].positives == 0 or candidates[0].negatives == 0:
        raise ValueError("the validation split lacks a class; AUC cannot rank candidates")


def best(candidates: Sequence[Candidate]) -> tuple[Candidate, int]:
    """The winner (highest rank key, ties to the highest grid_pos) and the tie count."""
    require_both_classes(candidates)
    top = max(c.rank_key for c in candidates)
    tied = [c for c in candidates if c.rank_key == top]
    return max(tied, key=lambda c: c.grid_pos), len(tied)


_GRID_SCHEMA = T.StructType(
    [
        T.StructField("grid_pos", T.IntegerType(), False),
        T.StructField("num_iterations", T.IntegerType(), False),
        T.StructField("step_size", T.DoubleType(), False),
        T.StructField("mini_batch_fraction", T.DoubleType(), False),
        T.StructField("tp", T.LongType(), False),
        T.StructField("tn", T.LongType(), False),
        T.StructField("auc", T.DoubleType(), True),
    ]
)


def candidates_frame(spark, candidates: Sequence[Candidate]) -> DataFrame:
    rows = [
        (
            c.grid_pos,
            c.fit.num_iterations,
            float(c.fit.step_size),
            float(c.fit.fraction),
            c.tp,
            c.tn,
            c.auc,
        )
        for c in candidates
    ]
    return spark.createDataFrame(rows, _GRID_SCHEMA)


def sweep_points(params: Sequence[str]) -> list[tuple[str, float, int]]:
    """(param, value, grid_pos) of the last grid point holding each value of each parameter."""
    unknown = [p for p in params if p not in SWEEP_PARAMS]
    if unknown:
        raise ValueError(f"unknown sweep parameter(s): {unknown}; expected one of {SWEEP_PARAMS}")
    last: dict[tuple[str, float], int] = {}
    pos = 0
    for it in GRID_ITERATIONS:
        for s in GRID_STEPS:
            for f in GRID_FRACTIONS:
                values = {"numIterations": float(it), "stepSize": float(s), "miniBatchFraction": float(f)}
                for p in params:
                    last[(p, values[p])] = pos
                pos += 1
    return [(p, v, g) for (p, v), g in last.items()]


def timed_fits(
    train: DataFrame, dim: int, candidates: Sequence[Candidate], grid_positions: set[int],
    seed: int = DEFAULT_SEED, key: str = "url",
) -> dict[int, int]:
    """Wall time in ms of a separate fit of each listed grid point."""
    out = {}
    for c in candidates:
        if c.grid_pos in grid_positions:
            started = time.monotonic()
            fit_sgd(train, dim, c.fit.num_iterations, c.fit.step_size, c.fit.fraction, seed, key=key)
            out[c.grid_pos] = int((time.monotonic() - started) * 1000)
    return out
