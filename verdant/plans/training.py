"""The classifier's workflow: prepare judged rows, fit, predict and score.

``prepare`` turns clean judged rows into split, standardised examples and
returns the model parameters it fitted on the way (dictionary and
statistics).  The fitted values are plain Python objects; every data
frame stays lazy, so a caller composes them into one plan per output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import prediction_line
from verdant.operators.evaluation import confusion, predict
from verdant.operators.features import (
    Dictionary,
    Statistics,
    encode,
    fit_dictionary,
    fit_dictionary_and_statistics,
    scale,
    statistics_by_category,
)
from verdant.operators.sampling import assign_split, split_of
from verdant.operators.sgd import Fit, fit_grid, fit_sgd
from verdant.schema import (
    DEFAULT_FRACTION,
    DEFAULT_ITERATIONS,
    DEFAULT_SEED,
    DEFAULT_STEP,
    FEATURES,
    GRID_FRACTIONS,
    GRID_ITERATIONS,
    GRID_STEPS,
)

log = logging.getLogger("verdant")

ScaleOn = Literal["all", "train"]


@dataclass
class Prepared:
    """Split, encoded and standardised judged rows with their fitted parameters."""

    examples: DataFrame  # input columns + split, features (encoded), scaled
    dictionary: Dictionary
    stats: Statistics
    seed: int
    key: str

    @property
    def dim(self) -> int:
        return self.dictionary.dim

    def split(self, name: str) -> DataFrame:
        return self.examples.where(F.col("split") == F.lit(name))


@dataclass
class Model:
    """All that scoring needs: categories and number names, statistics and weights."""

    dictionary: Dictionary
    stats: Statistics
    weights: list[float]


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model as a table with one row per position of its vectors; fails if ``path`` exists."""
    d, s = model.dictionary, model.stats
    names = [(True, c) for c in d.categories] + [(False, n) for n in d.numbers]
    rows = [(i, *name, m, std, float(w), s.rows) for i, (name, m, std, w) in enumerate(zip(names, s.mean, s.std, model.weights))]
    schema = "pos int, is_category boolean, name string, mean double, std double, weight double, fitted_rows long"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Read a saved model, ready for ``score``."""
    rows = spark.read.parquet(path).orderBy("pos").collect()
    dictionary = Dictionary(tuple(r["name"] for r in rows if r["is_category"]), tuple(r["name"] for r in rows if not r["is_category"]))
    stats = Statistics(tuple(dictionary.names()), tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows), rows[0]["fitted_rows"])
    return Model(dictionary, stats, [r["weight"] for r in rows])


def prepare(
    clean: DataFrame, scale_on: ScaleOn = "all", seed: int = DEFAULT_SEED, key: str = "url", numbers: Sequence[str] = FEATURES
) -> Prepared:
    """Dictionary over all rows, encoding, split by key, statistics, scaling.

    ``scale_on='all'`` fits the statistics on every valid row before the
    split (the classic job's choice); ``'train'`` fits them on the train
    split only, so held-out rows do not leak into scaling.  ``numbers`` names
    the entries of the ``features`` arrays, of which there may be any number.
    """
    basis = None if scale_on == "all" else split_of(key, seed) == F.lit("train")
    dictionary, stats = fit_dictionary_and_statistics(clean, basis, numbers)
    encoded = assign_split(encode(clean, dictionary), key, seed)
    examples = scale(encoded, stats)
    return Prepared(examples, dictionary, stats, seed, key)


def fit_model(
    prepared: Prepared,
    num_iterations: int = DEFAULT_ITERATIONS,
    step_size: float = DEFAULT_STEP,
    fraction: float = DEFAULT_FRACTION,
) -> Fit:
    fit = fit_sgd(
        prepared.split("train"),
        prepared.dim,
        num_iterations,
        step_size,
        fraction,
        prepared.seed,
        key=prepared.key,
    )
    log.info(
        "fitted %d/%s/%s in %d ms (stopped at %d)",
        num_iterations,
        step_size,
        fraction,
        fit.fit_ms,
        fit.stopped_at,
    )
    return fit


def fit_all_candidates(prepared: Prepared) -> list[Fit]:
    """The 36 grid candidates in grid_pos order, fitted together."""
    return fit_grid(
        prepared.split("train"),
        prepared.dim,
        GRID_ITERATIONS,
        GRID_STEPS,
        GRID_FRACTIONS,
        prepared.seed,
        key=prepared.key,
    )


def weights_frame(prepared: Prepared, weights: list[float]) -> DataFrame:
    spark = prepared.examples.sparkSession
    schema = T.StructType(
        [
            T.StructField("pos", T.IntegerType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("weight", T.DoubleType(), False),
        ]
    )
    names = prepared.dictionary.names()
    return spark.createDataFrame([(i, names[i], float(w)) for i, w in enumerate(weights)], schema)


def labeled_predictions(prepared: Prepared, weights: list[float]) -> DataFrame:
    """Every example with margin and hard class."""
    return predict(prepared.examples, weights)


def split_auc(prepared: Prepared, weights: list[float], split: str) -> DataFrame:
    """rows, tp, fn, fp, tn, auc of a model on one split."""
    return confusion(predict(prepared.split(split), weights))


def report_auc(prepared: Prepared, weights: list[float], split: str) -> float | None:
    row = split_auc(prepared, weights, split).collect()[0]
    log.info("%s AUC = %s over %d rows", split, row["auc"], row["rows"])
    return row["auc"]


def encode_scoring(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Scoring rows encoded with the judged rows' dictionary; unseen categories are all-zero."""
    return encode(rows, dictionary)


def score(
    rows: DataFrame,
    prepared: Prepared | Model,
    weights: list[float],
    scaler: Literal["batch", "train"] = "batch",
) -> DataFrame:
    """Encode, standardise and predict scoring rows, adding the output line.

    ``scaler='batch'`` standardises by the scoring rows' own statistics (so
    a row's class depends on its batch); ``'train'`` reuses the judged
    rows' statistics, making each row's class depend on itself only.
    """
    encoded = encode_scoring(rows, prepared.dictionary)
    if scaler == "batch":
        stats = statistics_by_category(rows, prepared.dictionary)
    else:
        stats = prepared.stats
    scored = predict(scale(encoded, stats), weights)
    return scored.withColumn("value", prediction_line(F.col("url"), F.col("prediction")))
