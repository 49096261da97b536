"""Binary logistic regression fitted by mini-batch gradient descent.

For t = 1..T the mini-batch B_t holds the train rows whose key hashes
below the batch fraction (``u('batch:<seed>:<t>:<key>') < f``), so the
batch is a function of seed, iteration and key only: it does not depend
on partitioning, and a fit with fewer iterations is a prefix of a longer
one.  Each iteration is one aggregation over the persisted train rows:

    g = mean over B_t of (sigmoid(w.x) - y) * x
    w <- w - step / sqrt(t) * g

An empty batch leaves w unchanged.  From the second update on, the fit
stops once ||w_new - w|| < 0.001 * max(||w_new||, 1).  There is no
intercept and no regularisation.

The weights (one double per encoded position) are the only thing that
travels from the driver to the executors, inside the per-partition
gradient function; the gradient comes back as K * D partial sums per
partition, added up by a map-side combined keyed sum.  ``fit_trials``
advances any number of models in the same pass, each with its own step,
batch fraction, rows, scaling and inputs, so the 36-point tuning grid costs
at most 10 passes over the data instead of 171, and so do its five folds.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import batch_hash
from verdant.operators.features import Statistics
from verdant.schema import CONVERGENCE_TOL, DEFAULT_SEED


@dataclass(frozen=True)
class View:
    """The rows that one model sees, and how it standardises them."""

    parts: frozenset[int] | None = None  # only rows of these parts; all when None
    scaling: Statistics | None = None  # vectors are taken as they are when None

    def members(self, part: np.ndarray) -> np.ndarray:
        return np.ones(len(part), bool) if self.parts is None else np.isin(part, list(self.parts))


@dataclass(frozen=True)
class Trial:
    """One fit among several that share every pass over the rows."""

    step_size: float
    fraction: float
    view: View = View()
    dropped: frozenset[int] = frozenset()  # positions of the vector that the model does without


def standardised(x: np.ndarray, scaling: Statistics | None) -> np.ndarray:
    """(x - mean) / std per column, 0.0 where std is 0 or missing."""
    if scaling is None:
        return x
    mean, std = np.array(scaling.mean, float), np.array(scaling.std, float)
    varied = std > 0
    return np.where(varied, (x - np.where(varied, mean, 0.0)) / np.where(varied, std, 1.0), 0.0)


def by_scaling(views: Sequence[View]) -> list[tuple[Statistics | None, list[int]]]:
    """The numbers of the views that share each scaling."""
    groups: dict[Statistics | None, list[int]] = {}
    for k, view in enumerate(views):
        groups.setdefault(view.scaling, []).append(k)
    return list(groups.items())


@dataclass
class TraceStep:
    t: int
    batch_rows: int
    step_norm: float
    weight_norm: float
    converged: bool


@dataclass
class Fit:
    num_iterations: int
    step_size: float
    fraction: float
    weights: list[float]
    trace: list[TraceStep] = field(default_factory=list)
    fit_ms: int = 0

    @property
    def stopped_at(self) -> int:
        return self.trace[-1].t if self.trace else 0


def _norm(v: Sequence[float]) -> float:
    return math.sqrt(sum(a * a for a in v))


class _Trajectory:
    """Driver-side state of one fit."""

    def __init__(self, dim: int, trial: Trial):
        self.trial = trial
        self.step = trial.step_size
        self.w = [0.0] * dim
        self.updates = 0
        self.converged = False
        self.trace: list[TraceStep] = []
        self.snapshots: dict[int, list[float]] = {}

    def apply(self, t: int, batch_rows: int, grad_sum: Sequence[float]) -> None:
        if batch_rows == 0:
            self.trace.append(TraceStep(t, 0, 0.0, _norm(self.w), False))
            return
        rate = self.step / math.sqrt(t)
        # A dropped position keeps its weight of 0, as if the vector lacked it.
        new = [wj if j in self.trial.dropped else wj - rate * gj / batch_rows for j, (wj, gj) in enumerate(zip(self.w, grad_sum))]
        diff = _norm([a - b for a, b in zip(new, self.w)])
        wn = _norm(new)
        self.updates += 1
        conv = self.updates >= 2 and diff < CONVERGENCE_TOL * max(wn, 1.0)
        self.w = new
        self.converged = conv
        self.trace.append(TraceStep(t, batch_rows, diff, wn, conv))


def _persisted(train: DataFrame, key: str, label: str, vector: str, part: str | None) -> DataFrame:
    return train.select(
        F.col(key).alias("_key"),
        F.col(label).cast("double").alias("_y"),
        F.col(vector).alias("_x"),
        (F.lit(0) if part is None else F.col(part).cast("int")).alias("_part"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _gradient_sums(
    data: DataFrame, dim: int, weights: np.ndarray, trials: Sequence[Trial], seed: int, t: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum over each trial's batch of (sigmoid(w.x) - y) x, and the batch sizes.

    ``weights`` is a (K, dim) matrix, one row per trial.  Batch membership is a
    JVM-side hash column per distinct fraction.  Each partition turns its Arrow
    batches into a dense matrix and computes the gradients of all trials that
    share a scaling with two matrix products; it emits K * (dim + 1) partial
    sums, which a keyed sum (map-side combined) adds up.  The plan has the same
    shape every iteration, so nothing is recompiled.
    """
    k_count = len(trials)
    fractions = sorted({trial.fraction for trial in trials})
    cols = [F.col("_x"), F.col("_y"), F.col("_part")]
    for i, f in enumerate(fractions):
        member = F.lit(True) if f >= 1.0 else batch_hash("_key", seed, t) < F.lit(float(f))
        cols.append(member.alias(f"_b{i}"))
    wt = weights.T.copy()
    batch_of = [f"_b{fractions.index(trial.fraction)}" for trial in trials]
    groups = by_scaling([trial.view for trial in trials])
    size = k_count * (dim + 1)

    def partial_sums(batches):
        g = np.zeros((dim, k_count))
        n = np.zeros(k_count)
        for b in batches:
            rows = b.num_rows
            if rows == 0:
                continue
            x = b.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(rows, dim)
            y = b.column("_y").to_numpy(zero_copy_only=False)
            part = b.column("_part").to_numpy(zero_copy_only=False)
            seen = {view: view.members(part) for view in {trial.view for trial in trials}}
            drawn = {name: b.column(name).to_numpy(zero_copy_only=False).astype(bool) for name in set(batch_of)}
            for scaling, ks in groups:
                z = standardised(x, scaling)
                members = np.column_stack([seen[trials[k].view] & drawn[batch_of[k]] for k in ks])
                residual = 1.0 / (1.0 + np.exp(-(z @ wt[:, ks]))) - y[:, None]
                g[:, ks] += z.T @ (residual * members)
                n[ks] += members.sum(axis=0)
        values = np.concatenate([g.T.reshape(-1), n])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size, dtype=np.int32)), pa.array(values)], names=["i", "v"]
        )

    total = np.zeros(size)
    for r in data.select(*cols).mapInArrow(partial_sums, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[r["i"]] = r["v"]
    return total[: k_count * dim].reshape(k_count, dim), total[k_count * dim :]


def fit_trials(
    train: DataFrame,
    dim: int,
    trials: Sequence[Trial],
    iterations: Sequence[int],
    seed: int = DEFAULT_SEED,
    key: str = "url",
    label: str = "label",
    vector: str = "scaled",
    part: str | None = None,
) -> list[dict[int, Fit]]:
    """Fit every trial for every iteration count: one {iterations: fit} per trial.

    All trials advance together, one pass over the train rows per iteration; a
    trial is frozen once it converges, and its weights are snapshotted after
    each requested iteration count.  ``part`` names the integer column that the
    trials' views choose rows by.  A trial without rows keeps weights of 0.
    """
    trajectories = [_Trajectory(dim, trial) for trial in trials]
    data = _persisted(train, key, label, vector, part)
    started = time.monotonic()
    try:
        if data.isEmpty():
            raise ValueError("the train split is empty")
        for t in range(1, max(iterations) + 1):
            active = [tr for tr in trajectories if not tr.converged]
            if active:
                w = np.array([tr.w for tr in active], dtype=float).reshape(len(active), dim)
                grads, counts = _gradient_sums(data, dim, w, [tr.trial for tr in active], seed, t)
                for tr, gradient, n in zip(active, grads, counts):
                    tr.apply(t, int(round(n)), gradient.tolist())
            if t in iterations:
                for tr in trajectories:
                    tr.snapshots[t] = list(tr.w)
    finally:
        data.unpersist()
    elapsed = int((time.monotonic() - started) * 1000)
    return [
        {
            it: Fit(it, tr.step, tr.trial.fraction, tr.snapshots[it], [st for st in tr.trace if st.t <= it], elapsed)
            for it in iterations
        }
        for tr in trajectories
    ]


def fit_grid(
    train: DataFrame,
    dim: int,
    iterations: Sequence[int],
    steps: Sequence[float],
    fractions: Sequence[float],
    seed: int = DEFAULT_SEED,
    key: str = "url",
    label: str = "label",
    vector: str = "scaled",
) -> list[Fit]:
    """Fit every (iterations, step, fraction) combination; grid order is iterations slowest."""
    trials = [Trial(s, f) for s in steps for f in fractions]
    fits = fit_trials(train, dim, trials, iterations, seed, key, label, vector)
    return [fit[it] for it in iterations for fit in fits]


def fit_sgd(
    train: DataFrame,
    dim: int,
    num_iterations: int,
    step_size: float,
    fraction: float,
    seed: int = DEFAULT_SEED,
    key: str = "url",
    label: str = "label",
    vector: str = "scaled",
) -> Fit:
    """Fit one model; raises ValueError when the train rows are empty."""
    started = time.monotonic()
    fit = fit_grid(train, dim, [num_iterations], [step_size], [fraction], seed, key, label, vector)[0]
    fit.fit_ms = int((time.monotonic() - started) * 1000)
    return fit
