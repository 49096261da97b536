"""Scoring crawled pages and the end-to-end jobs built on it.

Two scalers exist.  The classic job standardises a scoring batch by the
batch's own statistics (``scaler='batch'``), so a row's class depends on
the other rows it is scored with.  The ``'train'`` scaler reuses the
judged rows' statistics: a row's class then depends on the row alone,
which is what incremental, per-day and streaming scoring need.

Every scoring step is a narrow projection over the crawled rows with the
model's parameters as literals; the only shuffles are the de-duplication
of re-delivered fetches (keyed by ``fetch_id``, which is never hot) and
the final report aggregations, all of which combine map-side.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.columns import host_of, sigmoid, utc_day
from verdant.operators import cleaning
from verdant.plans import training
from verdant.plans.output import resumable_write, write_scored
from verdant.plans.reports import clean_crawled, clean_judged, default_model, prepared, tuned_model
from verdant.session import fresh_folder
from verdant.sources.tables import labeled_pages

log = logging.getLogger("verdant")

SCORED_COLUMNS = ["fetch_id", "url", "prediction", "value"]


def scored_feed(spark: SparkSession, data_dir: str, scaler: str = "batch") -> DataFrame:
    """Every valid crawled row scored by the default model (re-deliveries included)."""
    p, w = default_model(spark, data_dir)
    rows = clean_crawled(spark, data_dir)
    return training.score(rows, p, w, scaler=scaler)


def batch_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default model, batch-scaled: one prediction line per valid crawled row, written as text."""
    scored = scored_feed(spark, data_dir, "batch")
    return write_scored(spark, scored.select(*SCORED_COLUMNS), "batch-predictions")


def head_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten scored rows in delivery order (landed_at, fetch_id, url)."""
    scored = scored_feed(spark, data_dir, "batch")
    head = scored.orderBy("landed_at", "fetch_id", "url").limit(10)
    w = Window.orderBy("landed_at", "fetch_id", "url")
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *SCORED_COLUMNS)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, encode, standardise and split the judged rows, writing every artefact."""
    raw = labeled_pages(spark, data_dir)
    cleaning.quarantine_labeled(raw).write.parquet(fresh_folder(spark, "labeled-quarantine"))
    p = prepared(spark, data_dir)
    spark.createDataFrame(
        [(i, c) for i, c in enumerate(p.dictionary.categories)], "idx int, category string"
    ).write.parquet(fresh_folder(spark, "category-dictionary"))
    p.stats.to_frame(spark).write.parquet(fresh_folder(spark, "feature-statistics"))
    path = fresh_folder(spark, "split-examples")
    p.examples.select("url", "split", "label", "scaled").write.parquet(path)
    examples = spark.read.parquet(path)
    for r in examples.groupBy("split").count().collect():
        log.info("%s: %d rows", r["split"], r["count"])
    return examples


def default_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, fit 5/50/0.5, log validation and test AUC, score the feed and write lines."""
    p, w = default_model(spark, data_dir)
    training.report_auc(p, w, "validation")
    training.report_auc(p, w, "test")
    scored = training.score(clean_crawled(spark, data_dir), p, w, scaler="batch")
    return write_scored(spark, scored.select(*SCORED_COLUMNS), "default-run")


def tuned_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the model, log the winner and its test AUC, score the feed and write lines."""
    p = prepared(spark, data_dir)
    winner, w = tuned_model(p)
    log.info(
        "grid winner %d/%s/%s, validation AUC %s",
        winner.fit.num_iterations, winner.fit.step_size, winner.fit.fraction, winner.auc,
    )
    training.report_auc(p, w, "test")
    scored = training.score(clean_crawled(spark, data_dir), p, w, scaler="batch")
    return write_scored(spark, scored.select(*SCORED_COLUMNS), "tuned-run")


def default_run_train_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default job with crawled rows scaled by the judged rows' statistics."""
    scored = scored_feed(spark, data_dir, "train")
    return write_scored(spark, scored.select(*SCORED_COLUMNS), "train-scaled-run")


def probabilities(scored: DataFrame) -> DataFrame:
    """One row per fetch_id with margin, probability and class (probability > 0.5)."""
    per_fetch = scored.dropDuplicates(["fetch_id"])
    prob = sigmoid(F.col("margin"))
    return per_fetch.select(
        "fetch_id",
        "page_id",
        "url",
        "category",
        "fetched_at",
        "landed_at",
        "margin",
        prob.alias("probability"),
        F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def fetch_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return probabilities(scored_feed(spark, data_dir, "train"))


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and evergreen probability of every distinct crawled fetch."""
    return fetch_probabilities(spark, data_dir).select(
        "fetch_id", "page_id", "url", "margin", "probability", "prediction"
    )


def class_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the default run's rows: evergreen and ephemeral counts, unseen flag."""
    scored = scored_feed(spark, data_dir, "batch")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == 1).alias("evergreen"),
        F.count_if(F.col("prediction") == 0).alias("ephemeral"),
        F.bool_or("unseen").alias("unseen"),
    )


def host_share(per_fetch: DataFrame) -> DataFrame:
    """fetches, evergreen and share per host of one-row-per-fetch predictions."""
    return (
        per_fetch.withColumn("host", host_of("url"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("prediction") == 1).alias("evergreen"))
        .withColumn("share", F.col("evergreen") / F.col("fetches"))
    )


def evergreen_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct fetches predicted evergreen per host."""
    return host_share(fetch_probabilities(spark, data_dir))


def latest_per_page(per_fetch: DataFrame) -> DataFrame:
    """The verdict of each page's latest fetch (fetched_at, then fetch_id) and its fetch count.

    ``max`` of a struct ordered (fetched_at, fetch_id, ...) is a partial
    aggregate, so a page fetched millions of times is combined map-side
    and never gathered into one task.
    """
    latest = F.max(F.struct("fetched_at", "fetch_id", "url", "prediction")).alias("m")
    return per_fetch.groupBy("page_id").agg(latest, F.count(F.lit(1)).alias("fetches")).select(
        "page_id", "m.url", "m.fetched_at", "m.fetch_id", "m.prediction", "fetches"
    )


def merge_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of page verdicts into a page table keyed by page_id.

    The newer fetch (fetched_at, then fetch_id) wins, whatever the order of
    arrival; ``fetches`` adds up, so callers pass batches of fetches not
    seen before.
    """
    both = table.unionByName(batch)
    latest = F.max(F.struct("fetched_at", "fetch_id", "url", "prediction")).alias("m")
    return both.groupBy("page_id").agg(latest, F.sum("fetches").alias("fetches")).select(
        "page_id", "m.url", "m.fetched_at", "m.fetch_id", "m.prediction", F.col("fetches").cast("bigint")
    )


def latest_prediction_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdict per page, written as a page table keyed by page_id."""
    per_fetch = fetch_probabilities(spark, data_dir)
    path = fresh_folder(spark, "page-verdicts")
    latest_per_page(per_fetch).write.parquet(path)
    return spark.read.parquet(path)


def flips(per_fetch: DataFrame) -> DataFrame:
    """Per page with two or more fetches: fetches, class changes, first and last class.

    Skew-safe: rows are range-partitioned on (page_id, fetched_at,
    fetch_id), so a page fetched very often is spread over several
    partitions.  Within each (page, partition) segment a window counts
    inner flips; the segments of one page (at most one per partition) are
    then stitched in order, adding a flip wherever one segment's last class
    differs from the next one's first.
    """
    order = ["page_id", "fetched_at", "fetch_id"]
    ranged = per_fetch.select(*order, "url", "prediction").repartitionByRange(*order)
    seg = ranged.withColumn("segment", F.spark_partition_id())
    w = Window.partitionBy("page_id", "segment").orderBy("fetched_at", "fetch_id")
    with_prev = seg.withColumn("prev", F.lag("prediction").over(w))
    key = F.struct("fetched_at", "fetch_id")
    segments = with_prev.groupBy("page_id", "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("prediction"))).alias("inner"),
        F.min_by("prediction", key).alias("first"),
        F.max_by("prediction", key).alias("last"),
        F.max_by("url", key).alias("last_url"),
        F.min(key).alias("start"),
    )
    pages = segments.groupBy("page_id").agg(
        F.sum("n").alias("fetches"),
        F.sum("inner").alias("inner"),
        F.array_sort(F.collect_list(F.struct("start", "first", "last", "last_url"))).alias("s"),
    )
    n = F.size("s")
    joins = F.zip_with(
        F.slice("s", 2, F.greatest(n - 1, F.lit(0))), F.slice("s", 1, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.when(a["first"] != b["last"], 1).otherwise(0),
    )
    between = F.aggregate(joins, F.lit(0), lambda acc, v: acc + v)
    return pages.where(F.col("fetches") >= 2).select(
        "page_id",
        F.element_at("s", -1)["last_url"].alias("url"),
        F.col("fetches").cast("bigint").alias("fetches"),
        (F.col("inner") + between).cast("bigint").alias("flips"),
        F.element_at("s", 1)["first"].cast("int").alias("first_prediction"),
        F.element_at("s", -1)["last"].cast("int").alias("last_prediction"),
    )


def verdict_flips_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose predicted class changes between successive fetches."""
    return flips(fetch_probabilities(spark, data_dir))


def feed_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per url both judged and crawled: verdicts on its fetches next to its human labels."""
    fetches = fetch_probabilities(spark, data_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("prediction") == 1).alias("evergreen_fetches"),
    )
    labels = clean_judged(spark, data_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("labeled_rows"),
        F.count_if(F.col("label") == 1).alias("evergreen_labels"),
    )
    return fetches.join(labels, "url")


def score_landing_days(
    spark: SparkSession, data_dir: str, table: str, days: list[str] | None = None
) -> DataFrame:
    """Score the given UTC landing days (all when None) into a day-partitioned table.

    The train scaler makes a day's rows independent of other days, and a
    dynamic partition overwrite replaces exactly the partitions of the days
    run, so days may run in any order and any number of times.
    """
    p, w = default_model(spark, data_dir)
    rows = clean_crawled(spark, data_dir).withColumn("landed_day", utc_day("landed_at"))
    if days is not None:
        rows = rows.where(F.col("landed_day").isin([F.lit(d).cast("date") for d in days]))
    scored = training.score(rows, p, w, scaler="train")
    (
        scored.select("landed_day", *SCORED_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landed_day")
        .parquet(table)
    )
    return spark.read.parquet(table)


def score_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing day scored into a fresh day-partitioned table."""
    table = fresh_folder(spark, "scores-by-day")
    out = score_landing_days(spark, data_dir, table)
    return out.select("landed_day", *SCORED_COLUMNS)


def resume_scoring(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The default run's output under ``out``, finishing or redoing an interrupted attempt."""

    def make() -> DataFrame:
        p, w = default_model(spark, data_dir)
        return training.score(clean_crawled(spark, data_dir), p, w, scaler="batch").select(*SCORED_COLUMNS)

    return resumable_write(spark, make, out)


def resume_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable default scoring job into a fresh output folder."""
    return resume_scoring(spark, data_dir, fresh_folder(spark, "resumable-scores"))

