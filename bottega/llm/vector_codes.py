"""Vectors as short codes: each of their parts is replaced by the number of the nearest entry of a codebook.

The nearest entry is found by the triangle inequality.  A few fixed pivots are chosen at each part position, and the
distance of every part to them is computed once and kept.  In each round the entries' distances to the pivots are
known too, and |d(part, pivot) - d(entry, pivot)| is the least that part and entry can lie apart.  Entries are tried in
the order of that bound with exact integer arithmetic, until the bound of the next one exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from bottega.llm.batches import stored
from bottega.llm.vector_search import usable

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
PIVOTS = 4

# Rows compared at once, and how many copies of a group's total the rows of a large group are spread over.
ROWS_AT_ONCE = 2048
SPREAD = 64

# Pivot distances are rounded to 24 bits; bounds are lowered by more than that can matter.
ROUNDING = 1e-6


def _integers(vectors: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Rows x parts x components as integers, with zeros after the last component if the parts need them.

    Components so large that a squared distance could exceed 64 bits count as the largest that can't.
    """
    limit = math.isqrt(2**60 // max(1, length))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    whole = np.clip(np.floor(scale * values), -limit, limit).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(vectors), parts, -1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of two small sets of parts."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2, dtype=np.float64))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Of the first codebooks (parts x entries x components), entries that lie far from each other at each position."""
    chosen = []
    for book in entries:
        picked = [0]
        while len(picked) < count:
            picked.append(int(_apart(book, book[picked]).min(axis=1).argmax()))
        chosen.append(book[picked])
    return np.stack(chosen)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts of one position, the number of the nearest entry (the lowest, if several are) and the squared distance."""
    between = _apart(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        near, far = to_pivots[:, pivot, None], between[None, :, pivot]
        np.maximum(bounds, np.abs(near - far) - ROUNDING * (near + far), out=bounds)
    order = np.argsort(bounds, axis=1)
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), dtype=np.int64)
    searching = np.arange(len(parts))
    for entry in order.T:
        searching = searching[bounds[searching, entry[searching]] ** 2 <= best[searching]]
        if not len(searching):
            break
        tried = entry[searching]
        distance = ((parts[searching] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < best[searching]) | (distance == best[searching]) & (tried < found[searching])
        best[searching[better]], found[searching[better]] = distance[better], tried[better]
    return found, best


def _tiles(batches, length: int, parts: int, scale: int):
    """Batches of (id, vector, ...) in slices, each with its vectors as integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            tile = batch.slice(start, ROWS_AT_ONCE)
            yield tile, _integers(tile.column(1), length, parts, scale)


def _assign(tile: pa.RecordBatch, values: np.ndarray, books: np.ndarray, pivots: np.ndarray):
    """Entry numbers and squared distances, rows x parts."""
    to_pivots = tile.column(3).flatten().to_numpy().astype(np.float64).reshape(len(values), len(books), -1)
    found = [nearest_entries(values[:, part], to_pivots[:, part], books[part], pivots[part]) for part in range(len(books))]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             vec_id: str = "vec_id", vector: str = "embedding",
             group: str = "label") -> tuple[np.ndarray, DataFrame]:
    """The codebooks (parts x entries x components) and per vector its id, ``group``, ``code`` and ``error``.

    At most 256 entries fit a code.  Components x become the integers floor(scale * x).  The first codebooks are the
    parts of the vectors with the smallest ids, fewer than ``entries`` if there are fewer vectors.  Each round moves
    every entry to the rounded-down mean of the parts nearest to it; entries without any stay.  ``code`` holds two hex
    digits per part, ``error`` the sum of the squared distances.  NULL vectors and vectors with NULL or non-finite
    components are left out, as are vectors whose length differs from that of the smallest id.  Repeated rows stay
    repeated.  Without any vectors the codebooks are empty.
    """
    kept = vectors.filter(usable(F.col(vector))).select(vec_id, F.col(vector).alias("vector"), group)
    first = kept.orderBy(F.col(vec_id).asc_nulls_last(), "vector").limit(entries).toArrow().combine_chunks()
    coded = StructType([kept.schema[vec_id], kept.schema[group]]).add("code", "string").add("error", "long")
    if not first.num_rows:
        return np.zeros((parts, 0, 0), dtype=np.int64), vectors.sparkSession.createDataFrame([], coded)
    length = len(first["vector"][0])
    first = first.filter(pa.compute.equal(pa.compute.list_value_length(first["vector"]), length))
    books = _integers(first["vector"].combine_chunks(), length, parts, scale).transpose(1, 0, 2)
    pivots = choose_pivots(books)

    def to_pivots(batches):
        for batch in batches:
            for tile, values in _tiles([batch], length, parts, scale):
                apart = np.sqrt(((values[:, :, None] - pivots[None]) ** 2).sum(axis=3, dtype=np.float64))
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * parts * pivots.shape[1],
                                                 apart.astype(np.float32).ravel())
                yield pa.RecordBatch.from_arrays([*tile.columns, lists], names=near.names)

    near = StructType([*kept.schema]).add("to_pivots", ArrayType(FloatType()))
    placed = stored(kept.filter(F.size("vector") == length).mapInArrow(to_pivots, near), "vector_codes")
    for _ in range(rounds):
        books = _moved(placed, books, pivots, length, scale)

    def code(batches):
        for tile, values in _tiles(batches, length, parts, scale):
            chosen, distances = _assign(tile, values, books, pivots)
            codes = [row.tobytes().hex() for row in chosen.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([tile.column(0), tile.column(2), pa.array(codes, pa.string()),
                                              pa.array(distances.sum(axis=1))], names=coded.names)

    return books, placed.mapInArrow(code, coded)


def _moved(placed: DataFrame, books: np.ndarray, pivots: np.ndarray, length: int, scale: int) -> np.ndarray:
    """The codebooks after every entry has moved to the mean of the parts assigned to it."""
    parts, entries, width = books.shape

    def sums(batches):
        totals, counts = np.zeros(books.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for tile, values in _tiles(batches, length, parts, scale):
            chosen, _ = _assign(tile, values, books, pivots)
            at = np.broadcast_to(np.arange(parts), chosen.shape)
            np.add.at(totals, (at, chosen), values)
            np.add.at(counts, (at, chosen), 1)
        used = np.repeat(counts.ravel(), width)
        cells = np.flatnonzero(used)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": totals.ravel()[cells], "count": used[cells]})

    summed = placed.mapInArrow(sums, "cell long, total long, count long").groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow()  # a row per component of an entry
    moved = books.copy()
    moved.reshape(-1)[summed["cell"].to_numpy()] = summed["total"].to_numpy() // summed["count"].to_numpy()
    return moved


def with_group_error(coded: DataFrame, group: str = "label") -> DataFrame:
    """Add ``<group>_error``, the error summed over all rows of the same group; rows without a group form one.

    A sum beyond 64 bits is NULL.
    """
    coded = stored(coded, "vector_codes").withColumn("_share", F.pmod(F.xxhash64(*coded.columns), F.lit(SPREAD)))
    totals = coded.groupBy(F.col(group).alias("_group")).agg(F.try_sum("error").alias(f"{group}_error")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = coded.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_share") == F.col("_copy")))
    return joined.drop("_group", "_share", "_copy")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 over all components in decimal, by part, entry and position, with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
