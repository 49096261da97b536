"""Score toxicity by which of two zstandard dictionaries compresses a text's words better.

One dictionary is trained on words typical of toxic documents, the other on
words typical of ordinary ones.  Each word of a text is a window: how many
bytes shorter it gets with the toxic dictionary is its gain.  A document's
score comes from the number and share of its windows whose gain reaches each of
several thresholds, weighed by a calibration on documents that the dictionaries used
for it have not seen.

A word counts once per word before it when typical words are sought, so
that copies of a document don't make its words look typical.

Null and empty texts have no windows and get the score of a text without
toxic ones.  Repeated documents are scored alike.  Without labelled documents
of both kinds all scores are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import table
from verdant.llm.labelled import in_fold, labelled_texts
from verdant.llm.logistic import fit_logistic

#: Fit on at most so many documents of each kind.
PER_CLASS = 4000
TOXIC_BYTES, ORDINARY_BYTES = 2048, 16384
GAINS = (2, 3, 4, 5)
#: A match of fewer bytes than this saves less than the smallest threshold.
SHORTEST = 5
#: Every window stands between these, so that the fixed cost of a compressed block is the same for all.
#: Zstandard looks for no matches in the last eight bytes.
BEFORE, AFTER = b"\n#=-+~@^_`{}<>;", b"\x01\x02\x03\x04\x05\x06\x07\x08"
#: Gains are remembered for at most so many different words.
MEMORY = 500_000


def windows(text: str | None) -> list[bytes]:
    # bytes.lower and bytes.split know ASCII only.
    return [w.strip(b".,;:!?") for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]


def typical_words(texts: list[str], labels: list[int]) -> tuple[Counter, Counter]:
    """Words of ordinary and of toxic texts that are more frequent there; toxic ones by far."""
    seen = (set(), set())
    for text, label in zip(texts, labels):
        words = windows(text)
        seen[label].update(zip([b"", *words], words))
    ordinary, toxic = (Counter(word for _, word in pairs) for pairs in seen)
    n = [max(1, c.total()) for c in (ordinary, toxic)]
    more = lambda own, n_own, other, n_other, least, ratio: Counter(
        {w: c for w, c in own.items() if c >= least and c / n_own > ratio * (other[w] + 0.5) / n_other}
    )
    return more(ordinary, n[0], toxic, n[1], 3, 1), more(toxic, n[1], ordinary, n[0], 5, 16)


def train(words: Counter, size: int) -> bytes:
    """The content of a dictionary of at most ``size`` bytes for ``words``."""
    every = [w for w, n in sorted(words.items()) for _ in range(min(n, 50))]
    order = np.random.default_rng(0).permutation(len(every))
    samples = [b" " + b"  ".join(every[j] for j in order[i : i + 12]) + b" " for i in range(0, len(every), 12)]
    if sum(map(len, samples)) <= 2 * size or len(samples) < 50:
        return b"  ".join([b"", *sorted(words), b""])[-size:]
    trained = zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    # The content follows the entropy tables, which end with three repeat offsets: 1, 4 and 8.
    tables = trained.find(b"\x08\0\0\0", 0, 400)
    return trained[tables + 4 :] if tables > 0 else trained


class Gains:
    """By how many bytes the toxic dictionary shortens a word more than the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = map(self._compressor, (ordinary, toxic))
        self.parts = {toxic[i : i + SHORTEST] for i in range(len(toxic) - SHORTEST + 1)}
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        how = zstandard.ZstdCompressionParameters(
            window_log=15,
            hash_log=14,
            chain_log=14,
            search_log=5,
            min_match=4,
            strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False,
            write_checksum=False,
            write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content + BEFORE, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=how)
        return zstandard.ZstdCompressor(compression_params=how, dict_data=dictionary)

    def _gain(self, word: bytes) -> int:
        if len(self.known) >= MEMORY:
            self.known.clear()
        spaced, gain = b" " + word + b" ", 0
        # Without such a match in the toxic dictionary a word can't gain, so most words needn't be compressed.
        if any(spaced[i : i + SHORTEST] in self.parts for i in range(len(spaced) - SHORTEST + 1)):
            framed = BEFORE + spaced + AFTER
            gain = len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))
        self.known[word] = gain
        return gain

    def features(self, text: str | None) -> list[float]:
        """Logs of how many windows reach each threshold, then of their shares among a text's windows and twenty more."""
        words, known = windows(text), self.known
        gains = np.array([known[w] if w in known else self._gain(w) for w in words], np.int64)
        reached = np.log([(gains >= g).sum() + 0.1 for g in GAINS])
        return [*reached, *(reached - np.log(len(words) + 20))]


def fit(texts: list[str], labels: list[int]) -> tuple[bytes, bytes, np.ndarray] | None:
    """Both dictionaries and the weights of the calibration; None without texts of both kinds."""
    if len(set(labels)) < 2:
        return None
    learn = lambda rows: [train(w, size) for w, size in zip(typical_words([texts[i] for i in rows], [labels[i] for i in rows]), (ORDINARY_BYTES, TOXIC_BYTES))]
    by_label = sorted(range(len(texts)), key=labels.__getitem__)
    halves = [by_label[k::2] for k in (0, 1)]
    unseen = np.zeros((len(texts), 2 * len(GAINS)))
    for learned, judged in (halves, halves[::-1]):
        gains = Gains(*learn(learned))
        for i in judged:
            unseen[i] = gains.features(texts[i])
    return *learn(range(len(texts))), fit_logistic(unseen, np.array(labels))


@lru_cache(1)
def _gains(ordinary: bytes, toxic: bytes) -> Gains:
    return Gains(ordinary, toxic)


def score_toxicity(docs: DataFrame, model: tuple[bytes, bytes, np.ndarray] | None) -> DataFrame:
    """Per document: doc_id and score, from 0 to 1."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, toxic, weights = sent.value
        gains = _gains(ordinary, toxic)
        for batch in batches:
            x = np.array([gains.features(t.as_py()) for t in batch.column(1)]).reshape(-1, 2 * len(GAINS))
            score = 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the others are held out."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    model = fit(*labelled_texts(docs, table(spark, data_dir, "labels"), "toxic", ~held_out, PER_CLASS))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
