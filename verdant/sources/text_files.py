"""Reader of delimited text files in a folder, which tells each file's header line apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the first line of each file 0 and all others 1.

    Lines arrive in file order, and a large file comes in blocks.  A header is
    the first line of the block that starts at byte 0.
    """
    before = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        names, starts = batch.column("file_name"), batch.column("start").to_numpy()
        paths = names.dictionary_encode().indices.to_numpy()
        fresh = np.ones(batch.num_rows, bool)
        fresh[1:] = (paths[1:] != paths[:-1]) | (starts[1:] != starts[:-1])
        fresh[0] = (names[0].as_py(), starts[0]) != before
        before = names[-1].as_py(), starts[-1]
        line_no = np.where(fresh & (starts == 0), 0, 1)
        yield pa.RecordBatch.from_arrays([names, pa.array(line_no), batch.column("line")], names=["file_name", "line_no", "line"])


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every line of every file below ``folder``.

    ``line_no`` is 0 for the first line of a file, blank or not, and 1 for all
    others.  ``file_name`` is a slash and the last part of the path.  Only line
    feeds end a line.  Files are read in blocks, so one large file keeps many
    tasks busy.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # The full path tells files of one name in two folders apart.
    lines = text.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    marked = lines.mapInArrow(_mark_headers, "file_name string, line_no long, line string")
    return marked.withColumn("file_name", F.regexp_extract("file_name", "/[^/]*$", 0))
