"""Duplicates, benchmark overlap, mixing and personal data against plain Python.  All texts are made up."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import components, decontamination, mixing, personal_data, simhash

DOCS = "doc_id long, text string, source string"
ODD = [(900, None, "a"), (901, "", None), (902, " \n\t ", "b"), (903, "one", "b"), (903, "one", "b"), (None, "no id here at all", None)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def words_of(rng, n, vocabulary=60):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len(found) == len(roots) == 71
    assert len({roots[i] for i in range(41)}) == len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100]
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = words_of(rng, 300)
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 12)] + [" ".join(words_of(rng, 9)) for _ in range(30)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + ODD[:5]
    prints = simhash.fingerprints(spark.createDataFrame(rows, DOCS), "doc_id", 3)
    got = {(r["doc_id"], r["component"]) for r in simhash.groups(prints, "doc_id", 2).collect()}
    known = [(i, simhash.fingerprint(t, 3) & (2**64 - 1)) for i, t, _ in rows]
    least = {i: i for i, _ in known}
    for _ in known:
        for (a, x), (b, y) in itertools.combinations(known, 2):
            if (x ^ y).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
    assert got == set(least.items())
    assert least[901] == least[902] == 900


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_only_fingerprints_that_may_be_close_are_compared(spark, max_bits):
    rng = random.Random(max_bits)
    alone = [rng.getrandbits(64) for _ in range(300)]
    # Bits at both ends and on both sides of every block's edge.
    near = [x ^ sum(1 << b for b in rng.sample([0, 1, 10, 11, 15, 16, 31, 32, 47, 48, 62, 63], max_bits)) for x in alone[:40]]
    values = [int(np.uint64(x).astype(np.int64)) for x in alone + near]
    prints = spark.createDataFrame([(x,) for x in values * 2 + [None, None]], "fp long")
    close = {(a, b) for a, b in itertools.permutations(set(values), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    compared = [r["fp"] for r in simhash.with_company(prints, max_bits).collect()]
    assert len(compared) == len(set(compared)) < 200 and {a for a, _ in close} <= set(compared)
    links = {(r["a"], r["b"]) for r in simhash.close_links(prints, max_bits).collect()}
    assert links <= close and {x for link in links for x in link} == {a for a, _ in close}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = [(i, "the same text with a few words", "s") for i in range(5)] + ODD
    docs = spark.createDataFrame(rows, DOCS).withColumn("_row", F.lit("x")).drop("_row")
    left = simhash.keep_one_of_each(docs).collect()
    assert sorted((r["text"] or "").strip() for r in left) == ["", "no id here at all", "one", "the same text with a few words"]
    assert simhash.keep_one_of_each(docs.limit(0)).columns == docs.columns


def test_benchmark_overlap_matches_a_scan(spark):
    rng = random.Random(3)
    items = [(f"i{i}", " ".join(words_of(rng, rng.choice([0, 1, 4, 13, 20])))) for i in range(12)] + [("i0", None), (None, "w1 w2 w3 nameless")]
    texts = []
    for i in range(40):
        words = words_of(rng, rng.randint(0, 60))
        item = (rng.choice(items)[1] or "").split()
        at = rng.randint(0, len(words))
        texts.append((i, ", ".join(words[:at] + [w.upper() for w in item] + words[at:]), "s"))
    docs, bench = spark.createDataFrame([*texts, *ODD], DOCS), spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) if w]
    want = []
    for doc_id, text, _ in [*texts, *ODD]:
        words, hit, held = split(text), set(), set()
        for item, content in items:
            whole = split(content)
            for s in range(max(1, len(whole) - 12) if whole else 0):
                window = whole[s : s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(item)
        want.append((doc_id or -1, len(words), len(hit), tuple(sorted(held - {None})), len(hit) > 0 and 20 * len(hit) >= len(words)))
    rows = decontamination.contamination(docs, bench, 13).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in rows) == sorted(want)
    assert decontamination.remove_contaminated(docs, bench).count() == sum(not w[-1] for w in want)
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_mix_meets_capped_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words_of(rng, rng.randint(0, 30))), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(400)]
    docs = spark.createDataFrame([*rows, *ODD], DOCS).withColumn("size", F.lit("clash"))
    first, again = (sorted(map(str, mixing.mix(docs, (5, 2, 1), 1.5, 2.0).collect())) for _ in range(2))
    assert first == again
    total = {}
    for r in mixing.mix(docs, (5, 2, 1), 1.5, 2.0).collect():
        assert 0 <= r["taken"] <= 2 * r["size"]
        total.setdefault((r["source"], r["source_size"], r["target"]), []).append(r["taken"])
    assert sum(t for _, _, t in total) == pytest.approx(1.5 * sum(s for _, s, _ in total))
    for (_, size, target), taken in total.items():
        assert target <= 2 * size + 1e-6 and abs(sum(taken) - target) <= 1
    assert mixing.mix(docs.limit(0), (1,)).count() == 0


def test_repeated_text_of_a_mix(spark):
    mixed = spark.createDataFrame([("x  y z", 3, 5), ("none", 1, 0)], "text string, size long, taken long")
    assert sorted((r["epoch"], r["text"].split()) for r in mixing.repeated(mixed).collect()) == [(1, ["x", "y", "z"]), (2, ["x", "y"])]


def test_personal_data_matches_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+1 2", "é", " ", ".", "-", "0", "7", "ü@ü.de", "_q@r.st", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(500)]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + ODD, DOCS)
    for r in personal_data.with_entities(docs).collect():
        for kind, pattern in patterns.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, r["text"] or "") if valid(kind, m[0])]
            assert [(s["start"], s["end"]) for s in r[kind]] == want, (kind, r["text"])


def test_terms_that_stand_beside_one_address_only_are_found(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words_of(rng, 12)), "s") for i in range(400)]
    filler = ["red", "green", "blue", "black", "white", "brown"]
    rows += [(1000 + i, f"{w} {w} zorblax mail jo@site.example today {w} {w}", "s") for i, w in enumerate(filler)]
    rows += [(2000, "Only Zorblax here", "s")]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert "zorblax" not in " ".join(t.lower() for t in clean.values() if t)
    assert "jo@site" not in clean[1000] and "<email>" in clean[1000] and "red" in clean[1000]
    assert clean[5] == rows[5][1] and clean[900] is None
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def revealed(spark, rows):
    """The revealing terms of texts among 400 others, with the kind of entity that each reveals."""
    rng = random.Random(9)
    rows = [(i, " ".join(words_of(rng, 12)), "s") for i in range(400)] + [(1000 + i, text, "s") for i, text in enumerate(rows)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    found = personal_data.with_entities(docs.select("text")).where("size(email) + size(phone) > 0")
    return {r["word"]: r["kind"] for r in personal_data.revealing_terms(found, docs).collect()}


def test_terms_of_rare_entities_are_found(spark):
    # Invented people and addresses.  Five copies of a text prove no more than one.
    twice = ["w1 w2 marisol w3 ms@site.example w4 w5", "w6 marisol w7 ms@site.example w8 w9"]
    assert revealed(spark, twice + ["w1 once only@site.example w2"] * 5) == {"marisol": "email"}


def test_short_terms_and_terms_far_away_or_at_the_edge_are_found(spark):
    # Invented people, addresses and numbers.
    far = "w1 w2 w3 w4 " * 10
    rows = ["Li: li@site.example", f"Li {far} li@site.example", "anna82 +1 555 010 9999", "+1 555 010 9999 w3 anna82"]
    assert revealed(spark, rows) == {"li": "email", "anna82": "phone"}


def test_disclosure_matches_plain_python_with_copies_and_nulls(spark):
    # Invented addresses, some in many texts and some in one; texts come up to four times.
    rng = random.Random(11)
    mails = [f"p{i}@site.example" for i in range(20)]
    owners = [*range(12)] * 3 + [*range(12, 20)]
    texts = [" ".join([*words_of(rng, 6), *([f"n{owners[i]}", mails[owners[i]]] if i < len(owners) else [])]) for i in range(300)]
    rows = [(i, t, "s") for i, t in enumerate(texts + rng.choices(texts, k=200) + [texts[0]] * 3)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    found = personal_data.with_entities(docs.select("text")).where("size(email) > 0")
    got = {r["word"]: r["disclosure"] for r in personal_data.revealing_terms(found, docs).collect()}

    distinct = {t for _, t, _ in rows}
    outside = [({w for w in (t or "").split() if "@" not in w}, {w for w in (t or "").split() if "@" in w}) for t in distinct]
    want = {}
    for mail in mails:
        chance = sum(mail in e for _, e in outside) / len(distinct)
        for word in set().union(*(w for w, e in outside if mail in e)):
            both, all_ = sum(word in w and mail in e for w, e in outside), sum(word in w for w, _ in outside)
            likely = (both - 1 + personal_data.PRIOR * chance) / (all_ - 1 + personal_data.PRIOR)
            want[word] = max(want.get(word, 0), 1 - np.log(likely) / np.log(chance))
    want = {w: d for w, d in want.items() if d >= personal_data.GENERALISE}
    assert want and got == pytest.approx(want)


def test_terms_are_counted_without_moving_texts_that_do_not_repeat(spark):
    docs = spark.createDataFrame([(i, f"w{i} ann a@site.example", "s") for i in range(9)], DOCS)
    found = personal_data.with_entities(docs.select("text")).where("size(email) > 0")
    plan = personal_data.revealing_terms(found, docs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(word" in plan and "hashpartitioning(text" not in plan
