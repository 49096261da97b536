"""Jobs fed from the landed delimited files instead of the Parquet tables.

Ingestion is a per-line projection (see ``operators.ingest``); accepted
rows and rejected lines are written as tables under the shared folder so
that every later step reads a materialised input instead of re-parsing
the lines.  The training and scoring steps are the same operators the
table-fed jobs use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import ingest
from verdant.plans import training
from verdant.plans.output import write_scored
from verdant.session import fresh_folder
from verdant.sources.tables import page_lines

log = logging.getLogger("verdant")


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check every landed line once; write accepted rows and the quarantine table."""
    checked = ingest.checked_lines(page_lines(spark, data_dir))
    path = fresh_folder(spark, "ingested-lines")
    checked.select(
        "line_id", "file_name", "line_no", "kind", "fields", "reason"
    ).write.mode("errorifexists").parquet(path)
    lines = spark.read.parquet(path)
    return lines, ingest.rejected(lines)


def ingest_labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted train-file lines as line_id, url, category, features, label; writes both tables."""
    lines, rejected = ingest_tables(spark, data_dir)
    rejected.write.parquet(fresh_folder(spark, "line-quarantine"))
    return _materialise(spark, ingest.accepted_labeled(lines), "labeled-examples")


def ingest_unlabeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted test-file lines as line_id, url, category, features."""
    lines, rejected = ingest_tables(spark, data_dir)
    rejected.write.parquet(fresh_folder(spark, "line-quarantine"))
    return _materialise(spark, ingest.accepted_unlabeled(lines), "scoring-rows")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line with the first rule it breaks, written as a table."""
    _, rejected = ingest_tables(spark, data_dir)
    return _materialise(spark, rejected, "line-quarantine")


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: data lines, accepted and rejected counts."""
    return ingest.file_counts(page_lines(spark, data_dir))


def _run_from_files(spark: SparkSession, data_dir: str, tuned: bool) -> DataFrame:
    lines, rejected = ingest_tables(spark, data_dir)
    rejected.write.parquet(fresh_folder(spark, "line-quarantine"))
    train_rows = ingest.accepted_labeled(lines)
    test_rows = ingest.accepted_unlabeled(lines)
    p = training.prepare(train_rows)
    if tuned:
        from verdant.plans.reports import tuned_model

        winner, w = tuned_model(p)
        log.info("grid winner: %d/%s/%s", winner.fit.num_iterations, winner.fit.step_size, winner.fit.fraction)
    else:
        w = training.fit_model(p).weights
        training.report_auc(p, w, "validation")
    training.report_auc(p, w, "test")
    scored = training.score(test_rows, p, w, scaler="batch")
    return write_scored(spark, scored.select("line_id", "url", "prediction", "value"), "file-predictions")


def default_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default model trained on the landed train files, scoring the landed test files."""
    return _run_from_files(spark, data_dir, tuned=False)


def tuned_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-tuned model trained on the landed train files, scoring the landed test files."""
    return _run_from_files(spark, data_dir, tuned=True)

