"""Filter urls by how much better a model of accepted urls explains them than one of rejected urls.

Both models are variable-order Markov chains over the bytes of a url: the
chance of a byte after its last seven is smoothed by that after its last six,
and so on down to none.  The more different bytes followed a context, the more
weight the shorter one gets (Witten-Bell); a context never seen leaves it all.
A url's score is the mean difference of the two log-likelihoods per byte.  Urls
that rules decide are the examples.  The threshold is calibrated on them by
cross-fitting: each half is scored by models of the other half.

The counts are a table with a row for each different gram, so whole words,
numbers and parameters count, and the models grow with the urls.  Every join
of the smoothing meets at most 256 rows a key.  Of the grams of urls to score,
only those that make up a ``COMMON``-th of all are broadcast, which are
``COMMON`` at most; so no key of the other join is hot.

A null or empty url scores 0.  Repeated urls count each time.  Without
examples of both kinds the threshold is 0.  A column ``_row`` is not kept.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.common import ROW, kept, table, with_row_ids

#: Bytes of the longest gram, which fill a long.
ORDER = 8
COMMON = 10_000
#: Scores lie within -8 and 8 and are calibrated in steps of 1/250.
STEPS, REACH = 250, 8
#: Log chances are summed as whole millionths, so that sums don't depend on their order.
UNITS = 1_000_000
#: Examples are counted by half and kind (rejected, accepted); the models are those of either half and of both.
KINDS = ("n0", "n1", "n2", "n3")
MODELS = {"half_0": ("n0", "n1"), "half_1": ("n2", "n3"), "both": ("n0 + n2", "n1 + n3")}


def grams(urls: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the url, gram) for every byte: it and the seven before it, with zeros before the start."""
    coded = [url.encode("utf-8", "surrogatepass") for url in urls]
    data = np.frombuffer(b"".join(bytes(ORDER - 1) + url for url in coded), np.uint8).astype(np.uint64)
    sizes = np.array([len(url) for url in coded], np.int64)
    owner = np.repeat(np.arange(len(coded)), sizes)
    at = np.arange(len(owner)) + owner * (ORDER - 1)
    found = np.zeros(len(owner), np.uint64)
    for i in range(ORDER):
        found = found << np.uint64(8) | data[at + i]
    return owner, found.view(np.int64)


def _places(urls: DataFrame, key: str) -> DataFrame:
    """(``key``, gram, n) for ``urls`` (key, url); equal ones of up to 1,000 urls are counted together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                owner, gram = grams([url or "" for url in part.column("url").to_pylist()])
                rows = pa.table({key: part.column(key).take(pa.array(owner)), "gram": gram})
                yield from rows.group_by([key, "gram"]).aggregate([([], "count_all")]).rename_columns([key, "gram", "n"]).to_batches()

    return urls.select(key, "url").mapInArrow(run, f"{key} long, gram long, n long")


def _suffix(size: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)) if size < ORDER else F.col("gram")


def gram_ratios(examples: DataFrame) -> DataFrame:
    """For each gram of ``examples`` (kind, url): n and per model the log chance of its last byte if accepted, less that if rejected, in ``UNITS``.

    ``kind`` is twice the half plus 1 if accepted, or -1 for urls that count for no model.
    """
    counts = [F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)).alias(name) for i, name in enumerate(KINDS)]
    whole = kept(_places(examples, "kind").groupBy("gram").agg(*counts, F.sum("n").alias("n")), "url-grams")
    sizes = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), _suffix(size).alias("gram")) for size in range(1, ORDER + 1)]))
    shorter = whole.select(sizes.alias("part"), *KINDS, "n").groupBy("part.size", "part.gram").agg(*[F.sum(c).alias(c) for c in (*KINDS, "n")])
    after = Window.partitionBy("size", F.shiftrightunsigned("gram", 8))
    stats = []
    for model, kinds in MODELS.items():
        for kind, seen in zip("ra", map(F.expr, kinds)):
            different = F.sum(F.when(seen > 0, 1).otherwise(0)).over(after)
            stats.append(F.struct(seen.alias("seen"), F.sum(seen).over(after).alias("total"), different.alias("different")).alias(f"{model}_{kind}"))
    names = [f"{model}_{kind}" for model in MODELS for kind in "ra"]
    stored = kept(shorter.select("size", "gram", "n", *stats), "url-contexts")

    chances = None
    for size in range(1, ORDER + 1):
        now = stored.where(F.col("size") == size)
        if chances is None:
            now = now.select("*", *[F.lit(1 / 256).alias(f"{name}_shorter") for name in names])
        else:
            now = now.withColumn("suffix", _suffix(size - 1)).join(chances, "suffix")
        smoothed = [
            F.when(F.col(f"{name}.total") == 0, F.col(f"{name}_shorter"))
            .otherwise((F.col(f"{name}.seen") + F.col(f"{name}.different") * F.col(f"{name}_shorter")) / (F.col(f"{name}.total") + F.col(f"{name}.different")))
            .alias(f"{name}_shorter")
            for name in names
        ]
        chances = now.select(F.col("gram").alias("suffix"), "n", *smoothed)
        if size < ORDER:
            chances = chances.drop("n")
    ratios = [F.round((F.ln(f"{model}_a_shorter") - F.ln(f"{model}_r_shorter")) * UNITS).cast("long").alias(model) for model in MODELS]
    return kept(chances.select(F.col("suffix").alias("gram"), "n", *ratios), "url-ratios")


def _threshold(scored: DataFrame) -> float:
    """The score that separates accepted from rejected examples with the fewest errors, each kind weighing the same."""
    step = F.greatest(F.lit(0), F.least(F.lit(2 * REACH * STEPS), F.round((F.col("score") + REACH) * STEPS))).cast("int")
    rows = scored.groupBy("accepted", step.alias("step")).count().collect()
    hist = np.zeros((2, 2 * REACH * STEPS + 2))
    for row in rows:
        hist[int(row["accepted"]), row["step"]] = row["count"]
    if not hist.sum(axis=1).all():
        return 0.0
    below = np.concatenate([np.zeros((2, 1)), (hist / hist.sum(axis=1, keepdims=True)).cumsum(axis=1)], axis=1)
    errors = below[1] + 1 - below[0]
    best = np.flatnonzero(errors <= errors.min() + 1e-12)  # the middle of the widest gap
    return float((best.mean() - 0.5) / STEPS - REACH)


def compare_models(urls: DataFrame) -> DataFrame:
    """``urls`` (url, accepted: true, false or null where unknown, and more) with score and likely."""
    names = [name for name in urls.columns if name != ROW]
    rows = with_row_ids(urls)
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    kind = F.coalesce(half * 2 + F.col("accepted").cast("long"), F.lit(-1)).cast("long")
    ratios = gram_ratios(rows.select(kind.alias("kind"), "url"))
    total = ratios.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(ratios.where(F.col("n") * COMMON >= total).drop("n"))
    rare = ratios.where(F.col("n") * COMMON < total).drop("n")
    places = _places(rows, ROW)
    met = places.join(common, "gram").unionByName(places.join(common.select("gram"), "gram", "left_anti").join(rare, "gram"))
    sums = met.groupBy(ROW).agg(F.sum("n").alias("_n"), *[F.sum(F.col(model) * F.col("n")).alias(f"_{model}") for model in MODELS])
    score = lambda total: F.coalesce(total / (F.col("_n") * UNITS), F.lit(0.0))
    crossed = score(F.when(half == 0, F.col("_half_1")).otherwise(F.col("_half_0")))
    scored = kept(rows.join(sums, ROW, "left").select(*names, score(F.col("_both")).alias("score"), crossed.alias("_crossed")), "url-scores")
    known = scored.where("accepted is not null and url is not null")
    threshold = _threshold(known.select("accepted", F.col("_crossed").alias("score")))
    return scored.drop("_crossed").withColumn("likely", F.col("score") >= threshold)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (host and start of path) that fits the host or a domain above it."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge(pages: DataFrame, rules: dict[str, bool]) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block) and the models' score.

    ``rules`` maps a host and start of a path to whether it is allowed.  Urls
    that no rule fits get the verdict of the models learned from the others.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    allowed = [rule for rule, allow in rules.items() if allow]
    judged = compare_models(ruled.withColumn("accepted", F.col("rule").isin(allowed)))
    verdict = F.when(F.coalesce("accepted", "likely"), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by the standing rules, or else by the url models."""
    rules = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}
    return judge(table(spark, data_dir, "pages"), rules)
