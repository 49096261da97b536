"""Experiments on the classifier: which parameters, inputs and training rows serve it best.

The models of one experiment differ in their rows, inputs or scaling but are
fitted together, so an experiment takes as many passes over the pages as its
longest fit has iterations, however many models it compares.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import label_is_valid, label_value, unit_hash, utc_day
from verdant.operators import cleaning, tuning
from verdant.operators.evaluation import confusion
from verdant.operators.features import Dictionary, category_moments, combined_statistics, encode
from verdant.operators.sampling import split_of
from verdant.operators.sgd import Trial, View, fit_trials
from verdant.plans import training
from verdant.plans.reports import clean_crawled, clean_judged, prepared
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
from verdant.session import fresh_folder
from verdant.sources.tables import labeled_pages, read_table

FOLDS = 5


def fold_of(key: str, seed: int = DEFAULT_SEED, folds: int = FOLDS) -> Column:
    """A fold from 0 to ``folds`` - 1 that all rows of a key share."""
    return F.floor(unit_hash(F.concat(F.lit(f"fold:{seed}:"), F.col(key))) * folds).cast("int")


def cross_validate(p: training.Prepared, folds: int = FOLDS) -> list[tuple[int, int, float, float, int, float | None, float | None, bool]]:
    """Each grid candidate with its class AUC over the folds, all fitted in the passes of one grid search.

    (grid_pos, iterations, step, fraction, folds, mean AUC, least AUC, best).
    Folds that lack a class are left out.  The best mean after rounding to 9
    decimals wins, ties to the last grid point.
    """
    rows = p.examples.where("split <> 'test'").withColumn("fold", fold_of(p.key, p.seed, folds))
    settings = [(step, fraction) for step in GRID_STEPS for fraction in GRID_FRACTIONS]
    rest = [View(frozenset(range(folds)) - {fold}) for fold in range(folds)]
    trials = [Trial(*setting, view) for setting in settings for view in rest]
    fitted = fit_trials(rows, p.dim, trials, GRID_ITERATIONS, p.seed, p.key, part="fold")
    fits = [fit[iterations] for iterations in GRID_ITERATIONS for fit in fitted]
    held_out = [View(frozenset({n % folds})) for n in range(len(fits))]
    tested = tuning.evaluate_candidates(rows, fits, views=held_out, part="fold")
    out = []
    for pos in range(len(fits) // folds):
        fit = fits[pos * folds]
        aucs = [c.auc for c in tested[pos * folds : (pos + 1) * folds] if c.auc is not None]
        mean, least = (fmean(aucs), min(aucs)) if aucs else (None, None)
        out.append((pos, fit.num_iterations, fit.step_size, fit.fraction, len(aucs), mean, least))
    best = max(out, key=lambda c: (-1.0 if c[5] is None else round(c[5], 9), c[0]))
    return [(*c, c is best) for c in out]


def cross_validated_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and least class AUC of the 36 grid candidates over five folds, and the winner."""
    schema = "grid_pos int, num_iterations int, step_size double, mini_batch_fraction double, folds int, mean_auc double, min_auc double, best boolean"
    return spark.createDataFrame(cross_validate(prepared(spark, data_dir)), schema)


def backtest(clean: DataFrame, fetched_at: str = "fetched_at") -> list[tuple]:
    """Test the default model on each UTC month's rows after training on all rows before it.

    (first day, train rows, test rows, tp, fn, fp, tn, AUC).  Counts and moments
    per month and category are gathered once and merged month by month, so each
    model knows only the categories, means and deviations of its own past.
    """
    day = utc_day(fetched_at)
    dated = clean.withColumn("month", F.year(day) * 12 + F.month(day) - 1)
    moments = category_moments(dated, [F.col("month"), F.col("category")])
    dictionary = Dictionary(tuple(sorted({r["category"] for r in moments})))
    months = sorted({r["month"] for r in moments})
    if len(months) < 2:
        return []
    past, views = [], []
    for n, month in enumerate(months[1:], 1):
        # A category without rows so far has no spread, which leaves its indicator at 0.
        past.append(combined_statistics([r for r in moments if r["month"] < month], dictionary))
        views.append(View(frozenset(months[:n]), past[-1]))
    rows = encode(dated, dictionary)
    trials = [Trial(DEFAULT_STEP, DEFAULT_FRACTION, view) for view in views]
    fits = fit_trials(rows, dictionary.dim, trials, [DEFAULT_ITERATIONS], vector="features", part="month")
    tests = [View(frozenset({month}), stats) for month, stats in zip(months[1:], past)]
    tested = tuning.evaluate_candidates(rows, [fit[DEFAULT_ITERATIONS] for fit in fits], "features", tests, "month")
    return [
        (month, stats.rows, c.positives + c.negatives, c.tp, c.positives - c.tp, c.negatives - c.tn, c.tn, c.auc)
        for month, stats, c in zip(months[1:], past, tested)
    ]


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the default model, trained on everything fetched before a month, judges that month."""
    rows = backtest(cleaning.clean_labeled(labeled_pages(spark, data_dir), ["fetched_at"]))
    schema = "month int, train_rows long, test_rows long, tp long, fn long, fp long, tn long, auc double"
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return spark.createDataFrame(rows, schema).withColumn("month", first_day)


def drop_inputs(p: training.Prepared) -> list[tuple[str, float | None, float | None, float | None]]:
    """(input, validation AUC, test AUC, loss in test AUC) of the default model without each input; ``none`` drops nothing."""
    k = p.dictionary.size
    inputs = {"none": frozenset(), "category": frozenset(range(k))} | {name: frozenset({k + j}) for j, name in enumerate(p.dictionary.numbers)}
    trials = [Trial(DEFAULT_STEP, DEFAULT_FRACTION, dropped=dropped) for dropped in inputs.values()]
    fits = [fit[DEFAULT_ITERATIONS] for fit in fit_trials(p.split("train"), p.dim, trials, [DEFAULT_ITERATIONS], p.seed, p.key)]
    validation, test = ([c.auc for c in tuning.evaluate_candidates(p.split(split), fits)] for split in ("validation", "test"))
    return [(name, v, t, None if t is None else test[0] - t) for name, v, t in zip(inputs, validation, test)]


def drop_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the default model loses without its category indicators or any one number."""
    return spark.createDataFrame(drop_inputs(prepared(spark, data_dir)), "dropped string, validation_auc double, test_auc double, test_loss double")


def page_numbers(text: str, url: str) -> dict[str, Column]:
    """Lengths and counts taken from a page's text and address."""
    counts = {
        "text_chars": F.length(text),
        "text_words": F.regexp_count(text, F.lit("[^ \\t\\r\\n]+")),
        "url_chars": F.length(url),
        "url_slashes": F.regexp_count(url, F.lit("/")),
        "url_digits": F.regexp_count(url, F.lit("[0-9]")),
    }
    return {name: F.coalesce(count, F.lit(0)).cast("double") for name, count in counts.items()}


def train_with_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class AUC of the default model on the given numbers, and with five more from page text and url."""
    added = page_numbers("boilerplate", "url")
    pages = cleaning.clean_labeled(labeled_pages(spark, data_dir), ["boilerplate"])
    extended = pages.withColumn("features", F.concat("features", F.array(*added.values()))).drop("boilerplate")
    rows = []
    for name, clean, numbers in (("given", clean_judged(spark, data_dir), FEATURES), ("extended", extended, [*FEATURES, *added])):
        p = training.prepare(clean, numbers=numbers)
        weights = training.fit_model(p).weights
        rows.append((name, len(numbers), *(training.report_auc(p, weights, split) for split in ("validation", "test"))))
    return spark.createDataFrame(rows, "feature_set string, numeric_features int, validation_auc double, test_auc double")


def judged_fetches(judgements: DataFrame, crawled: DataFrame) -> DataFrame:
    """(url, category, features, label) per valid judgement of a valid fetch, as first delivered.

    Repeated judgements each count.
    """
    valid = judgements.where(label_is_valid("label")).select("fetch_id", label_value("label").alias("label"))
    first = F.min_by(F.struct("url", "category", "features"), "landed_at").alias("page")
    pages = crawled.join(valid.select("fetch_id").distinct(), "fetch_id", "left_semi").groupBy("fetch_id").agg(first)
    return valid.join(pages, "fetch_id").select("page.*", "label")


def retrain_with_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default model before and after it learns from judged fetches, tested on held-out ones.

    The new model is saved as a table, and tested as loaded from there.
    """
    path = fresh_folder(spark, "judged-fetches")
    judged_fetches(read_table(spark, data_dir, "feed_judgements"), clean_crawled(spark, data_dir)).write.parquet(path)
    judged = spark.read.parquet(path)
    held_out = judged.where(split_of("url") != "train")
    clean = clean_judged(spark, data_dir).select("url", "category", "features", "label")
    results = []
    for name, rows in (("before", clean), ("after", clean.unionByName(judged))):
        p = training.prepare(rows)
        saved = fresh_folder(spark, f"model-{name}")
        training.save_model(spark, training.Model(p.dictionary, p.stats, training.fit_model(p).weights), saved)
        model = training.load_model(spark, saved)
        r = confusion(training.score(held_out, model, model.weights, scaler="train")).collect()[0]
        results.append((name, p.split("train").count(), *(r[c] for c in ("rows", "tp", "fn", "fp", "tn", "auc"))))
    return spark.createDataFrame(results, "model string, train_rows long, test_rows long, tp long, fn long, fp long, tn long, auc double")
