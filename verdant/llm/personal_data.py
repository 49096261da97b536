"""Find personal data, and the terms that give it away.

Four kinds are matched by pattern: email addresses, IP addresses, payment cards
and phone numbers.  These are the protected entities.  A term that often stands
beside one of them reveals it even where the entity itself is removed: the
share of its own information that the term discloses about an entity e is

    log(P(e | term) / P(e)) / -log P(e)

estimated from the whole corpus: 1 means that the term gives the entity away,
0 that it says nothing.  From ``GENERALISE`` on, a term is replaced by its kind
of entity, from ``REMOVE`` on it is taken out, wherever it occurs.

A term stands beside an entity if a text holds both, the term outside of all
entities.  Copies of a text count once.  Chance is kept out by estimating
P(e | term) for one text that holds both from all the others, smoothed as if
``PRIOR`` more texts had held the term, with the entity as frequent there as
anywhere.  So every entity is judged, however rare, but a term that stands beside
it in a single text discloses nothing: any other word there would do as well.

Null and empty texts hold no personal data.  Repeated documents are treated
alike.  Everything is done by SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.common import blocks, kept, table, words

GENERALISE, REMOVE, PRIOR = 0.9, 0.98, 0.5
_KEY = ("_k1", "_k2")

# A match begins where the one before ended, or where no earlier start is possible; so no run of characters is tried twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.coalesce(part.try_cast("long"), F.lit(0)) <= 255))
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _placed(matches: Column, gaps: Column) -> Column:
    """(start, end, match) for each match, from the texts between the matches."""
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, begin, step, lambda acc: acc["found"])).otherwise(none)


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with one array per kind: email, ip, card, phone, each of (start, end, match)."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in PATTERNS.items()])
    gaps = lambda k: F.when(F.size(f"_{k}") > 0, F.split(text, PATTERNS[k], -1))
    placed = found.select("*", *[_placed(F.col(f"_{k}"), gaps(k)).alias(f"_at_{k}") for k in KINDS]).drop(*[f"_{k}" for k in KINDS])
    valid = lambda kind: lambda span: _valid(kind, span["match"])
    kinds = [F.filter(f"_at_{k}", valid(k)).alias(k) for k in KINDS]
    return placed.select(*[c for c in docs.columns if c not in KINDS], *kinds)


def _all_entities() -> Column:
    named = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"))
    return F.concat(*[F.transform(k, named(k)) for k in KINDS])


def _outside() -> Column:
    """The text without its entities."""
    spans = F.sort_array(F.transform(_all_entities(), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), acc["at"] + 1, F.greatest(F.lit(0), span["start"] - acc["at"]))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["text"], F.lit(" "), between).alias("text"))

    return F.aggregate(spans, begin, step, lambda acc: F.concat(acc["text"], F.lit(" "), F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))


def _further_copies(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """(word, n): how many rows, negated, hold each word in a further copy of a text whose key is ``repeated``."""
    copied = _keyed(docs.select("text")).join(repeated, list(_KEY), "left_semi").groupBy("text").agg((1 - F.count("*")).alias("n"))
    return copied.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"), "n")


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """(word, kind, disclosure) for the terms of ``docs`` that disclose an entity of ``found`` (text and entities) beyond the threshold."""
    named = F.array_distinct(F.transform(_all_entities(), lambda e: F.struct(e["kind"].alias("kind"), e["match"].alias("entity"))))
    around = found.dropDuplicates(["text"]).select("text", named.alias("entities"), F.array_distinct(words(_outside())).alias("beside"))
    around = _keyed(kept(around, "surroundings"))
    # One text alone discloses nothing, so only what several texts hold is paired and counted.
    mentions = around.select(*_KEY, F.inline("entities"))
    several = mentions.groupBy("kind", "entity").agg(F.count("*").alias("n_entity")).where("n_entity > 1")
    each = mentions.join(several, ["kind", "entity"]).join(around.select(*_KEY, "beside"), list(_KEY))
    beside = each.select("kind", "entity", "n_entity", F.explode("beside").alias("word"))
    pairs = beside.groupBy("kind", "entity", "n_entity", "word").agg(F.count("*").alias("n_both")).where("n_both > 1")
    texts = kept(_keyed(docs.select("text")).groupBy(*_KEY).agg(F.count("*").alias("n_rows")), "text-keys")
    spoken = docs.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"), F.lit(1).cast("long").alias("n"))
    # A word inside an entity is no term there.
    inside = around.select(F.explode(F.array_except(words(F.col("text")), F.col("beside"))).alias("word"), F.lit(-1).cast("long").alias("n"))
    copies = [_further_copies(docs, block) for block in blocks(texts.where("n_rows > 1").select(*_KEY))]
    counts = reduce(DataFrame.union, copies, spoken.union(inside)).groupBy("word").agg(F.sum("n").alias("n_word"))
    chance = F.col("n_entity") / F.lit(float(max(texts.count(), 1)))
    likely = (F.col("n_both") - 1 + PRIOR * chance) / (F.col("n_word") - 1 + PRIOR)
    disclosure = F.when(chance < 1, 1 - F.log(likely) / F.log(chance)).otherwise(0.0)
    known = pairs.join(counts, "word").withColumn("disclosure", disclosure)
    strongest = F.max(F.struct("disclosure", "kind")).alias("most")
    return known.where(F.col("disclosure") >= GENERALISE).groupBy("word").agg(strongest).select("word", "most.kind", "most.disclosure")


def _keyed(docs: DataFrame) -> DataFrame:
    """A 128-bit key of the text; rows that share it have the same terms."""
    return docs.select("*", F.xxhash64("text").alias(_KEY[0]), F.xxhash64(F.lit(1), "text").alias(_KEY[1]))


def term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, terms): where the ``terms`` occur in each text that has any, as (start, end, kind, disclosure)."""
    split = r"(?<=[\x00-\x2F\x3A-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x60\x7B-\x7F])"
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = []
    for block in blocks(terms):
        spoken = _keyed(docs.select("text")).select("text", *_KEY, F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
        holding = spoken.join(block, "word").groupBy(*_KEY).agg(F.min("text").alias("text"))
        # Each piece is a word with what follows it; the first may have no word.
        pieces = holding.select(*_KEY, F.posexplode(F.split(lower, split)).alias("at", "piece"))
        end = F.sum(F.length("piece")).over(Window.partitionBy(*_KEY).orderBy("at"))
        word = F.regexp_extract("piece", r"^[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", 0)
        placed = pieces.select(*_KEY, (end - F.length("piece")).cast("int").alias("start"), word.alias("word")).join(block, "word")
        found.append(placed.select(*_KEY, F.struct("start", (F.col("start") + F.length("word")).alias("end"), "kind", "disclosure").alias("term")))
    if not found:
        return _keyed(docs.select("text")).select(*_KEY, F.array().cast("array<struct<start:int,end:int,kind:string,disclosure:double>>").alias("terms")).limit(0)
    return reduce(DataFrame.union, found).groupBy(*_KEY).agg(F.sort_array(F.collect_list("term")).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the entities of each kind and ``terms``: revealing terms outside of them."""
    found = with_entities(docs.select("text")).where(F.size(_all_entities()) > 0)
    terms = kept(revealing_terms(kept(found, "entities"), docs), "terms")
    places = kept(term_places(docs, terms), "term-places")
    joined = _keyed(with_entities(docs.drop("terms", *_KEY))).join(places, list(_KEY), "left").drop(*_KEY)
    outside = lambda t: ~F.exists(_all_entities(), lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"]))
    none = F.array().cast(places.schema["terms"].dataType)
    return joined.withColumn("terms", F.coalesce(F.filter("terms", outside), none))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities replaced by their kind, and revealing terms by the kind they reveal or by nothing."""
    names = docs.columns
    entities = F.transform(_all_entities(), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("<"), e["kind"], F.lit(">")).alias("by")))
    by = lambda t: F.when(t["disclosure"] >= REMOVE, "").otherwise(F.concat(F.lit("<"), t["kind"], F.lit(">")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), by(t).alias("by")))
    found = find_personal_data(docs.drop(*KINDS, "terms")).withColumn("_cuts", F.sort_array(F.concat(entities, terms)))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, cut: Column) -> Column:
        between = F.substring(F.col("text"), acc["at"] + 1, F.greatest(F.lit(0), cut["start"] - acc["at"]))
        joined = F.when(cut["start"] >= acc["at"], F.concat(acc["text"], between, cut["by"])).otherwise(acc["text"])
        return F.struct(F.greatest(acc["at"], cut["end"]).alias("at"), joined.alias("text"))

    clean = F.aggregate("_cuts", begin, step, lambda acc: F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    changed = found.withColumn("text", F.when(F.size("_cuts") > 0, clean).otherwise(F.col("text")))
    own = [c for c in names if c in (*KINDS, "terms")]
    return changed.select(*[c for c in names if c not in own])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the spans, and all spans with the revealing terms."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda kind, spans: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[written(k, F.col(k)) for k in KINDS])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, written("term", F.col("terms"))), ",").alias("spans"),
    )
