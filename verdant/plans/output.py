"""Writing prediction output.

A scoring job writes its rows once as a Parquet table and the ``value``
column as a text folder, one line per row, both with Spark's commit
protocol: a folder is complete exactly when its ``_SUCCESS`` marker
exists.  Writing fails when the target folder already exists, so a job
never appends to or overwrites an earlier output by accident.

``resumable_write`` adds restart on top: every attempt writes a new
sub-folder, and a small marker folder named for the attempt is written
last.  A restarted job that finds a finished marker returns that attempt's
output untouched; one that does not simply writes a fresh attempt with a
marker of its own.  Partial attempts are never read, so no row is lost or doubled.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from verdant.session import fresh_folder

log = logging.getLogger("verdant")

COMPLETE_MARKER = "_COMPLETE"


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail at once, before any work is done, where an output folder exists."""
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            raise FileExistsError(f"output folder {name} exists")


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row; fails if ``path`` exists."""
    df.select(column).write.mode("errorifexists").text(path)


def write_scored(spark: SparkSession, scored: DataFrame, name: str, lines_path: str | None = None) -> DataFrame:
    """Materialise scored rows as a table, write their lines, and return the table."""
    table = fresh_folder(spark, name)
    scored.write.mode("errorifexists").parquet(table)
    out = spark.read.parquet(table)
    write_lines(out, lines_path or f"{table}-lines")
    log.info("wrote %d prediction lines", out.count())
    return out


def completed_attempt(spark: SparkSession, out: str) -> str | None:
    """The finished attempt folder under ``out``, or None when no attempt finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/{COMPLETE_MARKER}-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    attempts = sorted(f.getPath().getParent().getName().removeprefix(f"{COMPLETE_MARKER}-") for f in found)
    return f"{out}/{attempts[0]}" if attempts else None


def resumable_write(spark: SparkSession, make: "callable", out: str) -> DataFrame:
    """Write ``make()`` under ``out`` unless a finished attempt is already there.

    Returns the finished table.  A stop at any point leaves either no
    finished marker (the next run writes a new attempt) or one that names a
    fully committed attempt.
    """
    done = completed_attempt(spark, out)
    if done is not None:
        log.info("output %s is already complete", out)
        return spark.read.parquet(f"{done}/table")
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    df = make()
    df.write.mode("errorifexists").parquet(f"{out}/{attempt}/table")
    table = spark.read.parquet(f"{out}/{attempt}/table")
    write_lines(table, f"{out}/{attempt}/lines")
    spark.createDataFrame([(attempt,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{out}/{COMPLETE_MARKER}-{attempt}"
    )
    return table
