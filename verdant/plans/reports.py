"""Reports over the judged pages: data quality, features, model and evaluation.

Every function takes a SparkSession and the folder holding the input
tables and returns a DataFrame.  Functions that fit a model fit it once
per call; the fitted parameters enter the returned plan as literals.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import sigmoid, unquote
from verdant.operators import cleaning, evaluation, tuning
from verdant.operators.features import dictionary_table, statistics_by_category
from verdant.operators.sampling import split_assignment as assign_urls
from verdant.operators.sampling import split_counts as count_splits
from verdant.operators.sgd import fit_sgd
from verdant.plans import training
from verdant.plans.training import Prepared
from verdant.schema import FEATURES, SPLITS
from verdant.session import fresh_folder
from verdant.sources.tables import labeled_pages, unlabeled_pages

log = logging.getLogger("verdant")


# ---------------------------------------------------------------- inputs


def clean_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_labeled(labeled_pages(spark, data_dir))


def clean_crawled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_unlabeled(unlabeled_pages(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str, scale_on: training.ScaleOn = "all") -> Prepared:
    return training.prepare(clean_judged(spark, data_dir), scale_on)


def default_model(spark: SparkSession, data_dir: str) -> tuple[Prepared, list[float]]:
    p = prepared(spark, data_dir)
    return p, training.fit_model(p).weights


# ---------------------------------------------------------- data quality

# Row validity in DuckDB SQL, the same rules as operators.cleaning: a
# feature is the missing mark or a finite decimal once quotes are removed
# and surrounding white space trimmed; a category is non-empty; a label
# is exactly 0 or 1.
_SQL_NUMBER = (
    "({c} IS NOT NULL AND (replace({c}, '\"', '') = '?' OR coalesce(regexp_full_match("
    "regexp_replace(replace({c}, '\"', ''), '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace("
    "replace({c}, '\"', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE)), false)))"
)
VALID_ROW_SQL = " AND ".join(
    ["coalesce(replace(category, '\"', '') <> '', false)"] + [_SQL_NUMBER.format(c=c) for c in FEATURES]
)
VALID_LABEL_SQL = "coalesce(replace(label, '\"', '') IN ('0', '1'), false)"

# Evergreen and ephemeral counts per category of valid judged rows, in SQL.
CATEGORY_LABEL_BALANCE_SQL = f"""
WITH clean AS (
  SELECT replace(category, '"', '') AS category, CAST(replace(label, '"', '') AS INTEGER) AS label
  FROM labeled_pages WHERE {VALID_ROW_SQL} AND {VALID_LABEL_SQL}
)
SELECT category, count(*) AS rows, count_if(label = 1) AS positives, count_if(label = 0) AS negatives,
       count_if(label = 1) / count(*) AS positive_share
FROM clean GROUP BY category
"""

# Urls of valid judged rows carrying both labels, in SQL.
CONFLICTING_LABEL_URLS_SQL = f"""
WITH clean AS (
  SELECT replace(url, '"', '') AS url, CAST(replace(label, '"', '') AS INTEGER) AS label
  FROM labeled_pages WHERE {VALID_ROW_SQL} AND {VALID_LABEL_SQL}
)
SELECT url, count(*) AS rows, count_if(label = 1) AS positives
FROM clean GROUP BY url HAVING count_if(label = 1) > 0 AND count_if(label = 0) > 0
"""

# Raw, valid and distinct-url counts of both tables, in SQL.
INPUT_ROW_COUNTS_SQL = f"""
SELECT 'labeled_pages' AS table_name, (SELECT count(*) FROM labeled_pages) AS total_rows,
       count(*) AS valid_rows, count(DISTINCT replace(url, '"', '')) AS distinct_urls
FROM labeled_pages WHERE {VALID_ROW_SQL} AND {VALID_LABEL_SQL}
UNION ALL
SELECT 'unlabeled_pages', (SELECT count(*) FROM unlabeled_pages),
       count(*), count(DISTINCT replace(url, '"', ''))
FROM unlabeled_pages WHERE {VALID_ROW_SQL}
"""



def validate_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each judged row marked valid or not, with the first rule it breaks; invalid rows are quarantined."""
    raw = labeled_pages(spark, data_dir)
    cleaning.quarantine_labeled(raw).write.parquet(fresh_folder(spark, "labeled-quarantine"))
    return cleaning.validate_labeled(raw)


def clean_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid judged rows as typed values: unquoted category, 14 doubles, integer label."""
    return clean_judged(spark, data_dir)


def clean_unlabeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid crawled rows as typed values; invalid rows go to a quarantine table."""
    raw = unlabeled_pages(spark, data_dir)
    cleaning.quarantine_unlabeled(raw).write.parquet(fresh_folder(spark, "scoring-quarantine"))
    return cleaning.clean_unlabeled(raw)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and feature: rows, ``?`` marks, junk values and nulls."""
    return cleaning.missing_value_profile(
        {
            "labeled_pages": labeled_pages(spark, data_dir),
            "unlabeled_pages": unlabeled_pages(spark, data_dir),
        }
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and distinct-url row counts of both input tables."""

    def counts(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
        total = raw.agg(F.count(F.lit(1)).alias("total_rows"))
        valid = clean.agg(
            F.count(F.lit(1)).alias("valid_rows"), F.count_distinct("url").alias("distinct_urls")
        )
        return total.crossJoin(valid).select(F.lit(name).alias("table_name"), "*")

    lab = labeled_pages(spark, data_dir)
    unl = unlabeled_pages(spark, data_dir)
    return counts("labeled_pages", lab, cleaning.clean_labeled(lab)).unionByName(
        counts("unlabeled_pages", unl, cleaning.clean_unlabeled(unl))
    )


def conflicting_label_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls judged both evergreen and ephemeral among valid rows."""
    g = clean_judged(spark, data_dir).groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )
    return g.where((F.col("positives") > 0) & (F.col("positives") < F.col("rows")))


# Judged rows equal in all 20 columns (NULLs equal), in SQL over a view named labeled_pages.
DUPLICATE_LABELED_ROWS_SQL = """
SELECT url, page_id, label, fetched_at, count(*) AS copies
FROM labeled_pages
GROUP BY url, page_id, boilerplate, category, category_score, avg_link_len, link_ratio,
         compression_ratio, embed_ratio, frame_based, html_ratio, image_ratio, is_news,
         front_page, alnum_chars, link_count, url_words, spelling_ratio, label, fetched_at
HAVING count(*) >= 2
"""


def duplicate_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged rows delivered more than once, identical in every column."""
    return cleaning.duplicate_rows(
        labeled_pages(spark, data_dir), ["url", "page_id", "label", "fetched_at"]
    )


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space."""

    def cats(df: DataFrame, side: str) -> DataFrame:
        return (
            df.where(F.col("category").isNotNull())
            .select(unquote("category").alias("spelling"))
            .groupBy("spelling")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("side", F.lit(side))
        )

    both = cats(labeled_pages(spark, data_dir), "labeled").unionByName(
        cats(unlabeled_pages(spark, data_dir), "scoring")
    )
    norm = F.lower(F.regexp_replace("spelling", r"^\s+|\s+$", ""))
    g = both.withColumn("norm", norm).groupBy("norm").agg(
        F.array_sort(F.collect_set("spelling")).alias("variants"),
        F.sum(F.when(F.col("side") == "labeled", F.col("rows")).otherwise(0)).cast("bigint").alias("labeled_rows"),
        F.sum(F.when(F.col("side") == "scoring", F.col("rows")).otherwise(0)).cast("bigint").alias("scoring_rows"),
    )
    return g.where(F.size("variants") >= 2)


# Rows of valid judged rows per split, every split present, in SQL.  The
# split hash is the first 8 hex digits of md5('split:42:' || url) / 2^32.
SPLIT_COUNTS_SQL = f"""
WITH clean AS (
  SELECT replace(url, '"', '') AS url, CAST(replace(label, '"', '') AS INTEGER) AS label
  FROM labeled_pages WHERE {VALID_ROW_SQL} AND {VALID_LABEL_SQL}
), hashed AS (
  SELECT label, ('0x' || substr(md5('split:42:' || url), 1, 8))::UBIGINT / 4294967296.0 AS u FROM clean
), split AS (
  SELECT label, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM hashed
), names AS (
  SELECT * FROM (VALUES ('train'), ('validation'), ('test')) AS t(split)
)
SELECT names.split, count(label) AS rows, count_if(label = 1) AS positives, count_if(label = 0) AS negatives
FROM names LEFT JOIN split USING (split)
GROUP BY names.split
"""

# Distinct categories of valid judged rows numbered by code point, in SQL.
CATEGORY_DICTIONARY_SQL = f"""
WITH clean AS (
  SELECT replace(category, '"', '') AS category
  FROM labeled_pages WHERE {VALID_ROW_SQL} AND {VALID_LABEL_SQL}
)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, count(*) AS rows
FROM clean GROUP BY category
"""

# Missing marks, junk values and nulls per table and raw feature column, in SQL.
MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS feature, count(*) AS rows, "
    f"count_if({c} IS NOT NULL AND replace({c}, '\"', '') = '?') AS missing, "
    f"count_if({c} IS NOT NULL AND replace({c}, '\"', '') <> '?' AND NOT {_SQL_NUMBER.format(c=c)}) AS invalid, "
    f"count_if({c} IS NULL) AS nulls FROM {t}"
    for t in ("labeled_pages", "unlabeled_pages")
    for c in FEATURES
)


# -------------------------------------------------------------- features


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories numbered by code point, with row counts; written as a table for scoring."""
    path = fresh_folder(spark, "category-dictionary")
    dictionary_table(clean_judged(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def category_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evergreen and ephemeral counts per category."""
    return (
        clean_judged(spark, data_dir)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
        .withColumn("positive_share", F.col("positives") / F.col("rows"))
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every encoded position over all valid rows."""
    p = prepared(spark, data_dir)
    path = fresh_folder(spark, "feature-statistics")
    p.stats.to_frame(spark).write.parquet(path)
    return spark.read.parquet(path)


def feature_statistics_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics fitted on the train split only."""
    return prepared(spark, data_dir, scale_on="train").stats.to_frame(spark)


def encode_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return p.examples.select("url", "label", "features")


def encode_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    enc = training.encode_scoring(clean_crawled(spark, data_dir), p.dictionary)
    return enc.select("fetch_id", "url", "features", "unseen")


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows whose category never occurs among valid judged rows."""
    dictionary = training.fit_dictionary(clean_judged(spark, data_dir))
    rows = clean_crawled(spark, data_dir)
    known = F.col("category").isin(*dictionary.categories) if dictionary.size else F.lit(False)
    return rows.where(~known).select("fetch_id", "url", "category")


def scale_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).examples.select("url", "label", "scaled")


def scale_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    rows = clean_crawled(spark, data_dir)
    stats = statistics_by_category(rows, p.dictionary)
    return training.scale(training.encode_scoring(rows, p.dictionary), stats).select("fetch_id", "url", "scaled")


def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_urls(clean_judged(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_splits(prepared_splits(spark, data_dir))


def prepared_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    from verdant.operators.sampling import assign_split

    return assign_split(clean_judged(spark, data_dir))


# ----------------------------------------------------------------- model


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the default model (5 iterations, step 50, fraction 0.5); logs the fit time."""
    p = prepared(spark, data_dir)
    fit = training.fit_model(p)
    log.info("default fit took %d ms", fit.fit_ms)
    return training.weights_frame(p, fit.weights)


def fit_logistic_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch gradient descent: 300 iterations, step 1."""
    p = prepared(spark, data_dir)
    fit = training.fit_model(p, 300, 1.0, 1.0)
    return training.weights_frame(p, fit.weights)


def sgd_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    fit = training.fit_model(p)
    schema = T.StructType(
        [
            T.StructField("t", T.IntegerType(), False),
            T.StructField("batch_rows", T.LongType(), False),
            T.StructField("step_norm", T.DoubleType(), False),
            T.StructField("weight_norm", T.DoubleType(), False),
            T.StructField("converged", T.BooleanType(), False),
        ]
    )
    rows = [(s.t, s.batch_rows, s.step_norm, s.weight_norm, s.converged) for s in fit.trace]
    return spark.createDataFrame(rows, schema)


def predict_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    return training.labeled_predictions(p, w).select("url", "split", "label", "margin", "prediction")


def prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    pred = training.labeled_predictions(p, w)
    return pred.where(F.col("split").isin("validation", "test")).select("split", "prediction", "label")


def auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    conf = evaluation.confusion(training.labeled_predictions(p, w), ["split"])
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = ["rows", "tp", "fn", "fp", "tn"]
    return names.join(F.broadcast(conf), "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "auc"
    )


def validation_auc_default(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    return training.split_auc(p, w, "validation")


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    return training.split_auc(p, w, "test")


def _eval_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    return evaluation.with_probability(training.labeled_predictions(p, w))


def auc_from_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _eval_predictions(spark, data_dir).where(F.col("split").isin("validation", "test"))
    # Probabilities rise with margins but round to 1.0 early, which would make ties.
    return evaluation.probability_auc(pred, ["split"], "margin")


def approx_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split probability AUC from at most 1000 equal-frequency score bins."""
    pred = _eval_predictions(spark, data_dir).where(F.col("split") == "test")
    auc = evaluation.binned_auc(pred)
    return spark.createDataFrame([(auc,)], "auc double")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _eval_predictions(spark, data_dir).where(F.col("split") == "test")
    return evaluation.calibration(pred)


def inspect_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 50 test rows by url (then vector) with label, prediction and the test AUC."""
    p, w = default_model(spark, data_dir)
    test_auc = training.split_auc(p, w, "test").collect()[0]["auc"]
    pred = training.labeled_predictions(p, w).where(F.col("split") == "test")
    head = pred.orderBy("url", "scaled").limit(50)
    return head.select(
        "url",
        "label",
        "prediction",
        (F.col("label") == F.col("prediction")).alias("correct"),
        "scaled",
        F.lit(test_auc).cast("double").alias("test_auc"),
    )


def misclassified_test_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    pred = training.labeled_predictions(p, w)
    wrong = pred.where((F.col("split") == "test") & (F.col("prediction") != F.col("label")))
    return wrong.select("url", "category", "label", "prediction", "margin")


def auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    p, w = default_model(spark, data_dir)
    pred = training.labeled_predictions(p, w).where(F.col("split").isin("validation", "test"))
    conf = evaluation.confusion(pred, ["category"])
    return conf.select(
        "category", "rows", (F.col("tp") + F.col("tn")).alias("correct"), "auc"
    )


def judged_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean judged rows plus ``_text``, the lower-cased title and body of the page."""
    from verdant.operators.learned import page_text

    raw = labeled_pages(spark, data_dir)
    return cleaning.clean_labeled(raw.withColumn("_text", page_text()), keep=["_text"])


def learned_evergreen_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of evergreen for each test row from a text-and-features model fitted on train."""
    from verdant.operators import learned

    p = training.prepare(judged_with_text(spark, data_dir), scale_on="train")
    model = learned.fit(p.split("train"))
    return learned.probability(model, p.split("test")).select("url", "probability")


def learned_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evergreen probability of every distinct crawled fetch from the text-and-features model."""
    from verdant.operators import learned
    from verdant.operators.learned import page_text

    p = training.prepare(judged_with_text(spark, data_dir), scale_on="all")
    model = learned.fit(p.examples)
    feed = cleaning.clean_unlabeled(unlabeled_pages(spark, data_dir).withColumn("_text", page_text()), keep=["_text"])
    rows = training.scale(training.encode_scoring(feed, p.dictionary), p.stats)
    # Scored first, so that the texts are not shuffled to find re-deliveries.
    scored = learned.probability(model, rows).select("fetch_id", "page_id", "url", "probability")
    return scored.dropDuplicates(["fetch_id"])


# ---------------------------------------------------------------- tuning


def grid_candidates(p: Prepared) -> list[tuning.Candidate]:
    fits = training.fit_all_candidates(p)
    cands = tuning.evaluate_candidates(p.split("validation"), fits)
    tuning.require_both_classes(cands)
    return cands


def grid_search_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.candidates_frame(spark, grid_candidates(prepared(spark, data_dir)))


def best_grid_params(spark: SparkSession, data_dir: str) -> DataFrame:
    winner, tied = tuning.best(grid_candidates(prepared(spark, data_dir)))
    log.info(
        "grid winner: %d iterations, step %s, fraction %s, validation AUC %s",
        winner.fit.num_iterations, winner.fit.step_size, winner.fit.fraction, winner.auc,
    )
    return spark.createDataFrame(
        [(winner.grid_pos, winner.fit.num_iterations, float(winner.fit.step_size),
          float(winner.fit.fraction), winner.auc, tied)],
        "grid_pos int, num_iterations int, step_size double, mini_batch_fraction double, auc double, tied int",
    )


def tuned_model(p: Prepared) -> tuple[tuning.Candidate, list[float]]:
    """The grid winner and its weights.

    Batches depend only on seed, iteration and key, so refitting the winner
    with its own parameters reproduces the grid's snapshot exactly; the
    snapshot is reused instead of paying for the refit.
    """
    winner, _ = tuning.best(grid_candidates(p))
    return winner, winner.fit.weights


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    _, w = tuned_model(p)
    return training.weights_frame(p, w)


def refit_swapped_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classic tuned refit, which passes the iteration count as the step size."""
    p = prepared(spark, data_dir)
    winner, _ = tuned_model(p)
    it = winner.fit.num_iterations
    fit = fit_sgd(p.split("train"), p.dim, it, float(it), winner.fit.fraction, p.seed, key=p.key)
    test_auc = training.split_auc(p, fit.weights, "test").collect()[0]["auc"]
    return training.weights_frame(p, fit.weights).withColumn("test_auc", F.lit(test_auc).cast("double"))


def top_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    _, w = tuned_model(p)
    frame = training.weights_frame(p, w)
    ranked = frame.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs("weight").desc(), F.col("pos").asc()))
    )
    return ranked.where(F.col("rank") <= 10).select(F.col("rank").cast("int"), "pos", "name", "weight")


def param_sweep(spark: SparkSession, data_dir: str, params=tuning.SWEEP_PARAMS) -> DataFrame:
    """Validation AUC and fit time of the last grid point holding each value of each parameter."""
    points = tuning.sweep_points(params)
    p = prepared(spark, data_dir)
    cands = grid_candidates(p)
    times = tuning.timed_fits(p.split("train"), p.dim, cands, {g for _, _, g in points}, p.seed, p.key)
    rows = [(name, value, g, cands[g].auc, times[g]) for name, value, g in points]
    return spark.createDataFrame(
        rows, "param string, value double, grid_pos int, auc double, fit_ms bigint"
    )


def grid_search_probability_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36 candidates judged by exact probability AUC on the validation split."""
    p = prepared(spark, data_dir)
    fits = training.fit_all_candidates(p)
    val = p.split("validation")
    tuning.require_both_classes(tuning.evaluate_candidates(val, fits[:1]))
    per = evaluation.candidate_margins(val, [f.weights for f in fits])
    aucs = evaluation.probability_auc(per, ["grid_pos"], "margin")
    grid = tuning.candidates_frame(spark, [tuning.Candidate(i, f, 0, 0, 0, 0) for i, f in enumerate(fits)])
    out = grid.select("grid_pos", "num_iterations", "step_size", "mini_batch_fraction").join(
        F.broadcast(aucs), "grid_pos"
    )
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("grid_pos").desc())
    return out.withColumn("best", F.row_number().over(w) == 1)


def compare_default_and_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    default = training.fit_model(p)
    winner, tuned_w = tuned_model(p)
    rows = []
    for name, fit, w in (("default", default, default.weights), ("tuned", winner.fit, tuned_w)):
        rows.append(
            (
                name,
                fit.num_iterations,
                float(fit.step_size),
                float(fit.fraction),
                training.split_auc(p, w, "validation").collect()[0]["auc"],
                training.split_auc(p, w, "test").collect()[0]["auc"],
            )
        )
    return spark.createDataFrame(
        rows,
        "model string, num_iterations int, step_size double, mini_batch_fraction double, "
        "validation_auc double, test_auc double",
    )
