"""Score text quality with a small convolutional network over bytes, in numpy.

Every byte becomes a symbol: the byte itself and whether the last eight bytes
stood up to 32 bytes earlier, which lets filters see repetition.  Symbols have
learned vectors, and learned filters slide over them.  The text is cut into
overlapping chunks, so that no place is missed; the strongest response
of each filter in a chunk is kept, averaged over the chunks and combined with
the text's length into one probability.

The network is fitted on a bounded sample of labelled documents; whole texts of
any length are scored in memory of one chunk's size.

Null and empty texts are scored as a chunk of padding.  Repeated documents are
scored alike.  Without labelled documents of both kinds every score is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from verdant.llm.common import table
from verdant.llm.labelled import in_fold, labelled_texts

#: Documents that score less are rejected.
ACCEPTED = 0.7
#: Fit on at most so many documents of each kind.
PER_CLASS = 3000
CHUNK, WIDTH, FILTERS, CHANNELS = 512, 6, 12, 8
LONGEST_PERIOD, RUN = 32, 8
EPOCHS, BATCH, CHUNKS_PER_TEXT = 12, 32, 6


def symbols(text: str | None) -> np.ndarray:
    """A number per byte, 256 higher where the last eight bytes repeat earlier ones; padding (0) fills a filter's width."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    repeats = np.zeros(len(data), bool)
    for period in range(1, min(LONGEST_PERIOD, len(data) - RUN) + 1):
        same = data[period:] == data[:-period]
        for step in (1, 2, 4):  # after each, runs of twice as many equal bytes
            same = same[step:] & same[:-step]
        repeats[period + RUN - 1 :] |= same
    out = data.astype(np.int16) + 256 * repeats
    return out if len(out) >= WIDTH else np.concatenate([out, np.zeros(WIDTH - len(out), np.int16)])


def chunk_starts(length: int) -> np.ndarray:
    """Chunks overlap by a filter's width, so that every place of every filter lies in one."""
    return np.arange(0, max(1, length - WIDTH + 1), CHUNK - WIDTH + 1)


class Network:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (512, CHANNELS))
        byte = np.arange(512) % 256
        kinds = [(byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57), byte == 32, byte >= 128, np.arange(512) >= 256]
        for channel, kind in enumerate(kinds):  # begin with kinds of characters
            self.vectors[:, channel] += kind
        self.filters = rng.normal(0, 0.3, (WIDTH, CHANNELS, FILTERS))
        self.bias = np.zeros(FILTERS)
        self.weights = rng.normal(0, 0.1, FILTERS + 2)
        self.parameters = [self.vectors, self.filters, self.bias, self.weights]

    def tables(self) -> np.ndarray:
        """What each symbol adds to each filter, by its place under the filter."""
        return np.einsum("sc,wcf->wsf", self.vectors, self.filters).astype(np.float32)

    def strongest(self, chunk: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in a chunk, and where."""
        n = len(chunk) - WIDTH + 1
        response = tables[0].take(chunk[:n], axis=0)
        for i in range(1, WIDTH):
            response += tables[i].take(chunk[i : i + n], axis=0)
        at = response.argmax(axis=0)
        return response[at, np.arange(FILTERS)], at

    def combine(self, pooled: np.ndarray, length: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights[:FILTERS] + self.weights[-2] * (np.log1p(length) / 5 - 1) + self.weights[-1], -30, 30))))

    def score(self, text: str | None, tables: np.ndarray) -> float:
        found = symbols(text)
        starts = chunk_starts(len(found))
        pooled = np.zeros(FILTERS)
        for start in starts:
            pooled += np.tanh(self.strongest(found[start : start + CHUNK], tables)[0] + self.bias)
        return self.combine(pooled / len(starts), len(found))

    def gradients(self, found: np.ndarray, label: int, starts: np.ndarray, tables: np.ndarray, out: list[np.ndarray]) -> None:
        """Add one text's gradients to ``out``.  Only the places of the strongest responses have any."""
        best = [self.strongest(found[s : s + CHUNK], tables) for s in starts]
        active = np.tanh(np.array([b[0] for b in best]) + self.bias)
        pooled = active.mean(axis=0)
        error = self.combine(pooled, len(found)) - label
        out[3] += error * np.concatenate([pooled, [np.log1p(len(found)) / 5 - 1, 1]])
        slope = error * self.weights[:FILTERS] * (1 - active**2) / len(starts)
        out[2] += slope.sum(axis=0)
        places = np.array([b[1] for b in best]) + starts[:, None]
        seen = found[places[..., None] + np.arange(WIDTH)]
        out[1] += np.einsum("kf,kfwc->wcf", slope, self.vectors[seen])
        np.add.at(out[0], seen, np.einsum("kf,wcf->kfwc", slope, self.filters))


def fit(texts: list[str], labels: list[int]) -> Network | None:
    """A network fitted by Adam, each kind of label weighing the same in every batch; None without both kinds."""
    if len(set(labels)) < 2:
        return None
    rng, net = np.random.default_rng(1), Network()
    found = [symbols(t) for t in texts]
    kinds = [np.flatnonzero(np.array(labels) == y) for y in (0, 1)]
    first, second = ([np.zeros_like(p) for p in net.parameters] for _ in range(2))
    steps = EPOCHS * max(40, len(texts) // BATCH)
    for step in range(1, steps + 1):
        tables, total = net.tables(), [np.zeros_like(p) for p in net.parameters]
        for y in (0, 1):
            for i in rng.choice(kinds[y], BATCH // 2):
                starts = chunk_starts(len(found[i]))
                if len(starts) > CHUNKS_PER_TEXT:
                    starts = rng.choice(starts, CHUNKS_PER_TEXT, replace=False)
                net.gradients(found[i], y, starts, tables, total)
        rate = 0.01 * (1 - step / (steps + 1))
        for value, gradient, m, v in zip(net.parameters, total, first, second):
            gradient = gradient / BATCH + 1e-4 * value
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def score_quality(docs: DataFrame, model: Network | None) -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1."""
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    sent, names = docs.sparkSession.sparkContext.broadcast(model), [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        tables = net.tables()
        for batch in batches:
            scores = pa.array([net.score(t.as_py(), tables) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    rows = docs.select(*names)
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def learned_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> Network | None:
    """The network for the quality labels, of which a quarter is held out."""
    return fit(*labelled_texts(docs, table(spark, data_dir, "labels"), "quality", ~in_fold("doc_id", 4, 2), PER_CLASS))


def remove_poor_documents(docs: DataFrame, model: Network | None, least: float = ACCEPTED) -> DataFrame:
    """The documents whose score reaches ``least``, with their columns."""
    scored = score_quality(docs.withColumnRenamed("score", "_own_score"), model)
    return scored.where(F.col("score") >= least).drop("score").withColumnRenamed("_own_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labels; the others are held out."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), learned_quality(spark, docs, data_dir))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
