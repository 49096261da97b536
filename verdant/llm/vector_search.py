"""Nearest vectors by cosine, from an inverted multi-index.

Each half of the unit vectors is quantised on its own, so k centroids per half
give k * k cells.  A query walks the pairs of centroids in the order of summed
distance, with a heap, until the cells visited hold a given share of all
entries, and only entries of these cells are compared.  The share is what
holds recall at any size: vectors without clusters have their neighbours
spread over many cells.

The centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed.
Queries are sent to the entries in blocks of bounded size, so neither a cell
that holds most entries nor copies of one vector load a single task.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, nor do rows without vec_id.  A query that
occurs twice is answered twice.  Ties go to the smaller vec_id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.common import kept, table

SAMPLE = 20_000
QUERY_BLOCK = 4096
ENTRY_BLOCK = 2048


def _centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    chosen = np.random.default_rng(0).permutation(len(points))[:k]
    centres = points[chosen].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1, keepdims=True) - 2 * points @ centres.T + (centres**2).sum(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in the order of summed distance until they hold ``wanted`` entries; sizes[i, j] counts the entries of a cell."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, cells, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append(int(rows[i]) * len(second) + int(columns[j]))
        held += sizes[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best rows, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    begin = np.searchsorted(query, query)
    return order[np.arange(len(query)) - begin < k]


class _Search:
    """Compares blocks of entries with the queries that visit their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, visits: np.ndarray, k: int):
        self.ids, self.vectors, self.unit, self.visits, self.k = ids, vectors, _unit(vectors), visits, k
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def add(self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray) -> None:
        unit = _unit(vectors)
        scores = np.full((len(self.ids), len(ids)), -np.inf)
        for cell in np.unique(cells):
            rows, asking = np.flatnonzero(cells == cell), np.flatnonzero(self.visits[:, cell])
            scores[np.ix_(asking, rows)] = self.unit[asking] @ unit[rows].T
        scores[self.ids[:, None] == ids] = -np.inf
        last = max(0, scores.shape[1] - self.k)
        least = np.partition(scores, last, axis=1)[:, last, None]
        query, entry = np.nonzero((scores >= least - 1e-9) & (scores > -np.inf))
        exact = np.concatenate([self._cosine(query[i : i + 65536], vectors[entry[i : i + 65536]]) for i in range(0, len(query), 65536)] or [np.zeros(0)])
        merged = [np.concatenate(pair) for pair in zip(self.found, (query, ids[entry], exact))]
        best = _best(*merged, self.k)
        self.found = tuple(part[best] for part in merged)

    def _cosine(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        own = self.vectors[query]
        return (own * vectors).sum(axis=1) / (np.sqrt((own * own).sum(axis=1)) * np.sqrt((vectors * vectors).sum(axis=1)))


def _usable(embedding: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return embedding.isNotNull() & ~F.exists(embedding, bad) & F.exists(embedding, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, cells: int = 32, share: float = 0.5) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks, its k nearest other rows.

    Returns query_id, rank, vec_id, score.  ``cells`` is the number of centroids
    per half, ``share`` the part of all entries whose cells a query visits.
    """
    spark = vectors.sparkSession
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    clean = clean.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    lengths = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    clean = clean.where(F.size("embedding") == lengths["size"])
    some = clean.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(-(-lengths["count"] // SAMPLE))) == 0).select("embedding").limit(SAMPLE)
    sample = some.toArrow()["embedding"].combine_chunks()
    sample = _unit(_matrix(sample if len(sample) else clean.select("embedding").limit(1).toArrow()["embedding"].combine_chunks()))
    half = max(1, lengths["size"] // 2)
    halves = [_centroids(sample[:, :half], cells), _centroids(sample[:, half:], cells)]
    sides = [len(c) for c in halves]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit = _unit(_matrix(batch.column("embedding")))
            near = [_distances(part, c).argmin(axis=1) for part, c in zip((unit[:, :half], unit[:, half:]), halves)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((near[0] * sides[1] + near[1]).astype(np.int32))], names=[*batch.schema.names, "cell"])

    index = kept(clean.mapInArrow(place, "vec_id long, embedding array<double>, asks boolean, cell int"), "vectors")
    sizes = np.zeros(sides[0] * sides[1], np.int64)
    for row in index.groupBy("cell").count().collect():  # one row per cell at most
        sizes[row["cell"]] = row["count"]
    wanted = max(share * sizes.sum(), 100 * k)
    n_queries = index.where("asks").count()
    blocks = max(1, -(-2 * n_queries // QUERY_BLOCK)) if n_queries > QUERY_BLOCK else 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit = _unit(_matrix(batch.column("embedding")))
            near = [_distances(part, c) for part, c in zip((unit[:, :half], unit[:, half:]), halves)]
            bits = np.zeros((len(unit), len(sizes)), bool)
            for i, (first, second) in enumerate(zip(*near)):
                bits[i, visited(first, second, sizes.reshape(sides), wanted)] = True
            packed = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), packed], names=["vec_id", "embedding", "visits"])

    numbered = index.where("asks").withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)))
    parts = []
    for block in range(blocks):
        asked = numbered.where(F.col("block") == block).select("vec_id", "embedding").mapInArrow(walk, "vec_id long, embedding array<double>, visits binary").toArrow().combine_chunks()
        if len(asked):
            parts.append(_search(index, asked, len(sizes), k, len(parts)))
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, asked: pa.Table, cells: int, k: int, block: int) -> DataFrame:
    """Each task's best entries for one block of queries."""
    ids, vectors = asked["vec_id"].to_numpy(), _matrix(asked["embedding"].combine_chunks())
    visits = np.frombuffer(b"".join(asked["visits"].to_pylist()), np.uint8).reshape(len(ids), -1)
    sent = index.sparkSession.sparkContext.broadcast((ids, vectors, visits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, visits = sent.value
        search = _Search(ids, vectors, np.unpackbits(visits, axis=1, count=cells).astype(bool), k)
        for batch in filter(len, batches):
            for i in range(0, len(batch), ENTRY_BLOCK):
                part = batch.slice(i, ENTRY_BLOCK)
                search.add(part.column("vec_id").to_numpy(), _matrix(part.column("embedding")), part.column("cell").to_numpy())
        query, found, scores = search.found
        columns = [np.full(len(query), block), query, ids[query], found, scores]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["block", "query", "query_id", "vec_id", "score"])

    return index.select("vec_id", "embedding", "cell").mapInArrow(run, "block long, query long, query_id long, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
