"""Readers for the classifier's Parquet inputs.

Each table is read lazily; Catalyst prunes the columns and pushes filters
into the Parquet scan, so a query that needs only the url and the
features never reads the page text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABELED_PAGES = "labeled_pages"
UNLABELED_PAGES = "unlabeled_pages"
PAGE_LINES = "page_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def labeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pages: url, page_id, boilerplate, category, 14 raw features, label, fetched_at."""
    return read_table(spark, data_dir, LABELED_PAGES)


def unlabeled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled fetches to score, with fetch_id, fetched_at and landed_at."""
    return read_table(spark, data_dir, UNLABELED_PAGES)


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed delimited files, one row per physical line."""
    return read_table(spark, data_dir, PAGE_LINES)
