"""The whole job from a folder of delimited files to a folder of prediction lines.

Files named ``train-*`` hold judged pages and files named ``test-*`` the pages
to score.  The output folder gets one text line per scored page; the run's
figures become a table beside it, in ``<output folder>-figures``.  The job
fails before it reads anything when either exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from verdant.operators import ingest
from verdant.operators.evaluation import confusion
from verdant.plans import training
from verdant.plans.output import require_absent, write_lines
from verdant.plans.reports import tuned_model
from verdant.schema import DEFAULT_FRACTION, DEFAULT_ITERATIONS, DEFAULT_STEP
from verdant.session import fresh_folder
from verdant.sources.text_files import folder_lines

FIGURES = (
    "mode string, labeled_rows long, train_rows long, validation_rows long, test_rows long, num_iterations int, step_size double, "
    "mini_batch_fraction double, validation_auc double, test_auc double, scored_rows long, evergreen_rows long"
)


def figures_path(output: str) -> str:
    return f"{output.rstrip('/')}-figures"


def accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of all files as typed rows, stored without the page text."""
    lines = folder_lines(spark, folder).withColumn("line_id", F.lit(None).cast("long"))
    path = fresh_folder(spark, "accepted-lines")
    ingest.accepted_all(ingest.checked_lines(lines)).drop("line_id").write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, source: str, output: str, tuned: bool = False) -> DataFrame:
    """Train on the folder's judged pages, score the others into ``output``, and return the run's figures.

    ``tuned`` takes the grid winner instead of the default model.  It raises
    ``ValueError`` when the validation split lacks a class, since no candidate
    can win then; nothing has been written to ``output`` by that time.
    """
    require_absent(spark, output, figures_path(output))
    rows = accepted_rows(spark, source)
    p = training.prepare(rows.where(F.col("kind") == ingest.TRAIN))
    if tuned:
        winner, weights = tuned_model(p)
        setting = winner.fit.num_iterations, winner.fit.step_size, winner.fit.fraction
    else:
        weights = training.fit_model(p).weights
        setting = DEFAULT_ITERATIONS, DEFAULT_STEP, DEFAULT_FRACTION
    splits = {r["split"]: r for r in confusion(training.labeled_predictions(p, weights), ["split"]).collect()}
    counts = [splits[name]["rows"] if name in splits else 0 for name in ("train", "validation", "test")]
    aucs = [splits[name]["auc"] if name in splits else None for name in ("validation", "test")]

    written = Observation()
    scored = training.score(rows.where(F.col("kind") == ingest.TEST), p, weights, scaler="batch")
    write_lines(scored.observe(written, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("evergreen")), output)
    figures = ("tuned" if tuned else "default", sum(counts), *counts, *setting, *aucs, written.get["rows"], written.get["evergreen"])
    spark.createDataFrame([figures], FIGURES).coalesce(1).write.parquet(figures_path(output))
    return spark.read.parquet(figures_path(output))
