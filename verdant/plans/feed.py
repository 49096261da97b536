"""Reports over the crawl feed: re-deliveries, hosts, drift and sketches.

Re-delivered fetches carry the same ``fetch_id`` and values, so every
report that counts fetches first reduces the feed to one row per
``fetch_id``: one shuffle on a key that is never hot.  The per-host and
per-category aggregations that follow combine map-side, so the front
page host, which carries about a tenth of the feed, costs one partial
row per task instead of one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.columns import host_of, unquote
from verdant.plans.reports import clean_crawled, clean_judged
from verdant.schema import FEATURES
from verdant.sources.tables import unlabeled_pages

QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-url sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


# The de-duplicated feed in SQL over a view named unlabeled_pages.
DEDUPE_REDELIVERIES_SQL = """
SELECT fetch_id,
       arg_min(url, landed_at) AS url,
       arg_min(page_id, landed_at) AS page_id,
       arg_min(fetched_at, landed_at) AS fetched_at,
       min(landed_at) AS first_landed_at,
       count(*) AS deliveries
FROM unlabeled_pages
GROUP BY fetch_id
"""

# Distinct fetches per host in SQL; the two host reports filter this.
_HOST_FETCHES_SQL = """
WITH per_fetch AS (
  SELECT fetch_id, any_value(replace(url, '"', '')) AS u, any_value(page_id) AS page_id
  FROM unlabeled_pages GROUP BY fetch_id
), hosts AS (
  SELECT lower(CASE WHEN strpos(u, '://') > 0
                    THEN regexp_extract(substr(u, strpos(u, '://') + 3), '^[^/?]*')
                    ELSE u END) AS host,
         page_id
  FROM per_fetch
), counts AS (
  SELECT host, count(*) AS fetches, count(DISTINCT page_id) AS pages FROM hosts GROUP BY host
)
"""

# The 20 hosts with most distinct fetches, in SQL.
TOP_HOSTS_BY_FETCHES_SQL = _HOST_FETCHES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, host) AS INTEGER) AS rank,
       host, fetches, pages, fetches / (SELECT sum(fetches) FROM counts) AS share
FROM counts
ORDER BY fetches DESC, host
LIMIT 20
"""

# Hosts with at least one percent of the distinct fetches, exact counts, in SQL.
HEAVY_HOSTS_SQL = _HOST_FETCHES_SQL + """
SELECT host, fetches AS approx_fetches
FROM counts
WHERE fetches >= 0.01 * (SELECT sum(fetches) FROM counts)
"""


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per fetch_id: its values, first landed_at and number of deliveries."""
    return feed.groupBy("fetch_id").agg(
        F.min_by("url", "landed_at").alias("url"),
        F.min_by("page_id", "landed_at").alias("page_id"),
        F.min_by("fetched_at", "landed_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl feed without re-deliveries, each fetch with its first delivery time."""
    return first_deliveries(unlabeled_pages(spark, data_dir))


def _per_host(feed: DataFrame) -> DataFrame:
    per_fetch = feed.select("fetch_id", "url", "page_id").dropDuplicates(["fetch_id"])
    return per_fetch.withColumn("host", host_of(unquote("url")))


def host_fetches(feed: DataFrame) -> DataFrame:
    """host, fetches, pages over distinct fetch_ids of the raw feed."""
    return _per_host(feed).groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("page_id").alias("pages")
    )


def top_hosts(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k hosts with most distinct fetches, ties by host, with their share of all fetches.

    Fetches are first counted per (host, page_id), which spreads a hot host
    over its pages. ``GROUP BY ROLLUP(host)`` over those pairs then yields
    the per-host rows and the grand total in one map-side combined
    aggregation over one scan of the feed; a single top-(k+1) sort puts the
    total row first and the k largest hosts after it, so the share is
    computed on those k+1 rows alone.
    """
    pairs = _per_host(feed).groupBy("host", "page_id").agg(F.count(F.lit(1)).alias("n"))
    rolled = pairs.rollup("host").agg(
        F.grouping("host").alias("is_total"),
        F.sum("n").alias("fetches"),
        F.count("page_id").alias("pages"),
    )
    head = rolled.orderBy(F.col("is_total").desc(), F.col("fetches").desc(), F.col("host").asc()).limit(k + 1)
    everything = Window.partitionBy()
    order = Window.partitionBy("is_total").orderBy(F.col("fetches").desc(), F.col("host").asc())
    total = F.max(F.when(F.col("is_total") == 1, F.col("fetches"))).over(everything)
    return (
        head.select("*", total.alias("total"), F.row_number().over(order).cast("int").alias("rank"))
        .where(F.col("is_total") == 0)
        .select("rank", "host", "fetches", "pages", (F.col("fetches") / F.col("total")).alias("share"))
    )


def top_hosts_by_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 hosts of the crawl feed by distinct fetches."""
    return top_hosts(unlabeled_pages(spark, data_dir))


def heavy_hosts(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of the distinct fetches, with their counts.

    The counts are exact, which meets any approximation bound; the cost is
    the fetch_id de-duplication plus one map-side combined count per host.
    """
    hosts = host_fetches(feed)
    total = hosts.agg(F.sum("fetches").alias("total"))
    return (
        hosts.crossJoin(total)
        .where(F.col("fetches") >= F.lit(share) * F.col("total"))
        .select("host", F.col("fetches").cast("bigint").alias("approx_fetches"))
    )


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hosts(unlabeled_pages(spark, data_dir))


def feature_quantiles(clean: DataFrame, qs=QUARTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """feature, q, value: approximate quantiles of each feature over one row per fetch_id.

    One pass computes a quantile sketch per feature; the 14 sketches are
    the only state, whatever the size of the feed.
    """
    per_fetch = clean.select("fetch_id", "features").dropDuplicates(["fetch_id"])
    aggs = [
        F.percentile_approx(F.col("features")[j], list(qs), accuracy).alias(f"q{j}")
        for j in range(len(FEATURES))
    ]
    row = per_fetch.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"q{j}")[i].alias("value"))
                for j, c in enumerate(FEATURES)
                for i, q in enumerate(qs)
            ]
        )
    ).alias("s")
    return row.select(stacked).select("s.feature", "s.q", "s.value")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_quantiles(clean_crawled(spark, data_dir))


def approx_distinct_pages_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct urls per category with a HyperLogLog++ sketch per category."""
    return (
        clean_crawled(spark, data_dir)
        .groupBy("category")
        .agg(F.approx_count_distinct("url", DISTINCT_RSD).cast("bigint").alias("approx_urls"))
    )


def _moments(df: DataFrame, prefix: str) -> DataFrame:
    aggs = []
    for j in range(len(FEATURES)):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"m{j}").alias(f"{prefix}_mean"),
                    F.col(f"s{j}").alias(f"{prefix}_std"),
                )
                for j, c in enumerate(FEATURES)
            ]
        )
    ).alias("s")
    return row.select(stacked).select("s.*")


def drift(labeled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per feature: labelled and scoring mean and sample std, and the standardised shift."""
    per_fetch = scoring.select("fetch_id", "features").dropDuplicates(["fetch_id"])
    a = _moments(labeled, "labeled")
    b = _moments(per_fetch, "scoring")
    shift = F.when(
        F.col("labeled_std").isNotNull() & (F.col("labeled_std") != 0),
        (F.col("scoring_mean") - F.col("labeled_mean")) / F.col("labeled_std"),
    )
    return a.join(b, "feature").withColumn("shift", shift)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift(clean_judged(spark, data_dir), clean_crawled(spark, data_dir))
