"""Where jobs write their outputs and intermediate tables.

Jobs that materialise a table (to cut lineage or to publish a result)
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
The library never picks a machine-local folder itself: a caller that runs
without that setting (a laptop, a test) sets it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique per call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
