"""Exact top-k search by tiled matrix products.

Queries are held in blocks of bounded size.  Every task multiplies a block with one tile of vectors after another,
keeps only each query's best few of a tile, and merges them into its running lists; the tasks' lists are merged in
two levels.  Scores are inner products of integers, so equal scores are truly equal and ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bottega.llm.batches import stored

# Bytes of query vectors that every worker holds at once, and the scores of one tile.
BLOCK_BYTES = 4_000_000
TILE_SCORES = 2_000_000

# Lists merged into one at the first level.
FAN_IN = 64

# Integers below this are exact in double precision.
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """True for vectors that are present and hold only finite numbers."""
    largest = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < largest))


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rows of equal length as integers floor(scale * x), in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(vectors), -1)


class BestLists:
    """Each query's k best (score, id) so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        scores = self.queries @ vectors.T
        scores[self.ids[:, None] == ids[None, :]] = -np.inf  # a vector is no neighbour of itself
        if scores.shape[1] > self.k:
            # Everything above the k-th best score stays, then as many equal ones as there is room for, by id.
            bar = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1:self.k]
            above = scores > bar
            equal = scores == bar
            room = self.k - above.sum(axis=1, keepdims=True)
            chosen = above | equal & (np.cumsum(equal, axis=1) <= room)
            columns = np.nonzero(chosen)[1].reshape(len(scores), self.k)
            scores, near = np.take_along_axis(scores, columns, axis=1), ids[columns]
        else:
            near = np.broadcast_to(ids, scores.shape)
        scores, near = np.hstack([self.scores, scores]), np.hstack([self.found, near])
        best = np.lexsort((near, -scores), axis=1)[:, :self.k]
        self.scores, self.found = np.take_along_axis(scores, best, axis=1), np.take_along_axis(near, best, axis=1)

    def rows(self) -> dict[str, np.ndarray]:
        full = np.isfinite(self.scores)
        queries = np.broadcast_to(self.ids[:, None], full.shape)[full]
        scores = self.scores[full].clip(-(2.0**63), 2.0**63 - 1024).astype(np.int64)
        return {"query_id": queries, "vec_id": self.found[full], "score": scores}


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows of each key."""
    order = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(vectors: DataFrame, block: pa.Table, k: int, scale: int) -> DataFrame:
    """The best k of ``vectors`` for each query of one block."""
    sent = vectors.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        lists: dict[int, BestLists] = {}
        table = sent.value.combine_chunks()
        lengths = pa.compute.list_value_length(table["vector"]).to_numpy()
        for length in np.unique(lengths):
            part = table.filter(pa.array(lengths == length))
            lists[length] = BestLists(part["id"].to_numpy(), _matrix(part["vector"].combine_chunks(), scale), k)
        for batch in batches:
            lengths = pa.compute.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for length in np.intersect1d(np.unique(lengths), list(lists)):
                part = batch.filter(pa.array(lengths == length))
                ids, matrix = part["id"].to_numpy(), _matrix(part["vector"], scale)
                step = max(k, TILE_SCORES // len(lists[length].ids))
                for start in range(0, len(ids), step):
                    lists[length].add(ids[start:start + step], matrix[start:start + step])
        for best in lists.values():
            yield pa.RecordBatch.from_pydict(best.rows())

    found = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
    found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
    return _best(_best(found, k, "part").drop("rank", "part"), k)


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id",
          vector: str = "embedding", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row that ``is_query`` marks: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of its best k.

    Components x become the integers floor(scale * x); the score is their inner product, exact below 2**53.  All
    rows but those with the query's own id are candidates.  Rows without id, NULL vectors and vectors with NULL or
    non-finite components take no part, and vectors of different lengths never meet.  A query id that repeats is
    asked once; a repeated candidate row takes a place each time.
    """
    rows = vectors.filter(F.col(vec_id).isNotNull() & usable(F.col(vector)))
    queries = rows.filter(is_query).groupBy(F.col(vec_id).cast("long").alias("id")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector"))
    size = queries.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    candidates = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    found = None
    for block in range(blocks):
        held = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        part = _search_block(candidates, held, k, scale)
        part = part if blocks == 1 else stored(part, "top_k")
        found = part if found is None else found.unionByName(part)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
