"""Nearest neighbours by counting collisions on single projections.

Each vector gets a position on every one of ``n_lines`` random lines, and each line
keeps its positions sorted.  A query opens a window around its own position on every
line; a vector collides once for each window that it lies in.  Near vectors collide
often.  Vectors with enough collisions are verified by their exact inner product.
While too few are found, the windows grow by a factor and only what they add is
counted, which is the same as hashing anew with wider buckets (virtual rehashing;
Gan et al. 2012, Huang et al. 2015).

The largest inner product is turned into the smallest distance by one more
coordinate, the root of what the vector's squared length lacks to the longest one.

Vectors are indexed in blocks where they lie, one for each Arrow batch.  Queries are
sent to all blocks, at most ``QUERIES_PER_PASS`` at a time, and further queries take
further passes.  Each task returns its best vectors for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.sources.tables import read_table

QUERIES_PER_PASS = 20_000
#: Queries whose collisions a task counts together.
QUERIES_AT_ONCE = 512


class CollisionIndex:
    """Sorted positions of a block of vectors on random lines."""

    def __init__(self, vectors: np.ndarray, longest: float, n_lines: int = 64, seed: int = 11):
        lack = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.lines = np.random.default_rng(seed).standard_normal((n_lines, vectors.shape[1] + 1))
        positions = self.lines @ np.column_stack([vectors, lack]).T
        self.order = np.argsort(positions, axis=1)
        self.positions = np.take_along_axis(positions, self.order, axis=1)
        self.longest, self.size = longest, len(vectors)

    def candidates(
        self, queries: np.ndarray, wanted: int, collisions: float, width: float = 0.7, growth: float = 1.1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, by its place, the rows that collide on the part ``collisions`` of the lines.

        Windows grow until there are ``wanted`` such rows, or all.
        """
        length = np.maximum(np.sqrt((queries**2).sum(1, keepdims=True)), 1e-300)
        at = self.lines[:, :-1] @ (queries / length * self.longest).T
        needed, wanted = int(np.ceil(collisions * len(self.lines))), min(wanted, self.size)
        edge = lambda ends, side: np.array([np.searchsorted(p, x, side) for p, x in zip(self.positions, ends)]).T
        counts = np.zeros((len(queries), self.size), np.int16)
        left, half = np.arange(len(queries)), width * self.longest
        low = high = edge(at, "left")
        while left.size:
            new_low, new_high = edge(at[:, left] - half, "left"), edge(at[:, left] + half, "right")
            short = []
            for i, q in enumerate(left.tolist()):
                ends = zip(self.order, new_low[i].tolist(), low[i].tolist(), high[i].tolist(), new_high[i].tolist())
                rings = [ring for order, a, b, c, d in ends for ring in (order[a:b], order[c:d])]
                counts[q] += np.bincount(np.concatenate(rings), minlength=self.size).astype(np.int16)
                found = np.flatnonzero(counts[q] >= needed)
                if len(found) < wanted:
                    short.append(i)
                else:
                    yield q, found
            left, low, high, half = left[short], new_low[short], new_high[short], half * growth


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, verified: float = 0.4, collisions: float = 0.5
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id, embedding``; other columns are not read.  A query
    never finds its own id.  Of each block at least ``k`` vectors and the part
    ``verified`` are compared exactly, which sets the recall: 0.4 gives over 0.9
    where neighbours are hardly nearer than the rest.  Equal scores go to the smaller
    id.  Vectors that are null, zero, of another length than most or that hold a null
    or a number that isn't finite take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return frame.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("v")).where(
            F.col("vec_id").isNotNull() & F.forall("v", good) & F.exists("v", lambda x: x != 0)
        )

    given, asked = usable(vectors), usable(queries).distinct()
    lengths = given.groupBy(F.size("v").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    ).orderBy(F.desc("n"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, longest = lengths["d"], float(np.sqrt(lengths["square"]))
    given, asked = given.where(F.size("v") == dimension), asked.where(F.size("v") == dimension)

    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    found = []
    for part in range(passes):
        chunk = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toArrow()
        ids = chunk["vec_id"].to_numpy()
        matrix = np.array(chunk["v"].to_pylist(), float).reshape(len(ids), dimension)
        sent = spark.sparkContext.broadcast((ids, matrix))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, query_vectors = sent.value
            best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = batch.column(0).to_numpy()
                block = batch.column(1).flatten().to_numpy().reshape(len(own), dimension)
                index = CollisionIndex(block, longest)
                hits = chain.from_iterable(
                    ((at + q, rows) for q, rows in index.candidates(
                        query_vectors[at:at + QUERIES_AT_ONCE], k + 1 + int(verified * len(own)), collisions))
                    for at in range(0, len(query_ids), QUERIES_AT_ONCE)
                )
                for q, rows in hits:
                    rows = rows[own[rows] != query_ids[q]]
                    ids = np.concatenate([best[q][0], own[rows]])
                    scores = np.concatenate([best[q][1], block[rows] @ query_vectors[q]])
                    top = _best(scores, ids, k)
                    best[q] = ids[top], scores[top]
            sizes = [len(b[0]) for b in best]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([b[0] for b in best])),
                    pa.array(np.concatenate([b[1] for b in best])),
                ], names=["query_id", "vec_id", "score"])

        found.append(given.mapInArrow(search, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(nearest_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
