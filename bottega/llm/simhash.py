"""Near-duplicate documents by SimHash fingerprints and a covering family of bit masks.

Fingerprints that differ in at most ``RADIUS`` bits link their documents.  Each bit position has a label of
``RADIUS + 1`` binary digits, not all zero, and each non-zero combination of digits gives one mask: the positions
whose label meets the combination in an odd number of digits.  Labels of up to ``RADIUS`` differing positions never
span all combinations, so some mask avoids every one of them: each pair within the radius agrees on a whole masked
fingerprint, in at least one of the 15 tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from bottega.llm.batches import map_texts, stored
from bottega.llm.components import connected_components

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Masks such that any ``radius`` positions are all outside at least one of them."""
    labels = [position % (2 ** (radius + 1) - 1) + 1 for position in range(bits)]
    return [sum(1 << position for position, label in enumerate(labels) if (label & choice).bit_count() % 2)
            for choice in range(1, 2 ** (radius + 1))]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as an unsigned integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()  # bytes: lower-cases A-Z only and splits at ASCII white space
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + shingle_words]) for i in range(max(1, len(found) - shingle_words + 1))]
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], dtype="<u8").view(np.uint8)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 19):
        part = hashes[start:start + (1 << 19)].reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, keep: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` and ``print``, the fingerprint as a signed 64-bit integer, for every row."""
    def prepare():
        return lambda texts: [[(value := fingerprint(text, shingle_words)) - (value >> 63 << 64) for text in texts]]

    return map_texts(documents, keep, text, [StructField("print", LongType())], prepare)


def _links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect, within one bucket, all prints that near pairs connect: fewer than there are prints."""
    ends: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    while len(prints):
        waiting, prints = [prints[0]], prints[1:]
        while waiting and len(prints):
            center = waiting.pop()
            near = np.bitwise_count((prints ^ center).view(np.uint64)) <= radius  # signed, it would count |x|
            if near.any():
                found, prints = prints[near], prints[~near]
                waiting.extend(found)
                ends.append(found)
                starts.append(np.full(len(found), center))
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints which chains of near pairs connect.

    A bucket holds the distinct prints that agree on one mask.  Inside it, each print found near another one is
    linked to that one and set aside, so a bucket of n prints gives fewer than n edges, never all of its pairs.
    """
    masks = [mask - (mask >> 63 << 64) for mask in covering_masks(radius)]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in masks]))
                          .alias("table", "key"))
    dealt = keyed.repartition("table", "key").sortWithinPartitions("table", "key")

    def run(batches):
        held = np.empty((0, 3), dtype=np.int64)

        def linked(rows):
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(rows)]])
            several = np.flatnonzero(np.diff(bounds) > 1)
            pairs = [_links(rows[bounds[i]:bounds[i + 1], 2], radius) for i in several]
            starts, ends = ([pair[side] for pair in pairs] for side in (0, 1))
            none = [np.empty(0, dtype=np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(none + starts)),
                                               pa.array(np.concatenate(none + ends))], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("table", "key", "print")]
            held = np.concatenate([held, np.stack(columns, axis=1).astype(np.int64)])
            if len(held) and (changes := np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))).size:
                whole = changes[-1] + 1  # the last bucket may go on in the next batch
                yield linked(held[:whole])
                held = held[whole:]
        if len(held):
            yield linked(held)

    return dealt.mapInArrow(run, "a long, b long")


def _grouped(documents: DataFrame, radius: int, shingle_words: int, text: Column | None = None) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``print`` and ``component`` (a print) for every row."""
    text = F.col("text") if text is None else text
    rows = documents.select(F.struct("doc_id", F.xxhash64(text).alias("text_key")).alias("row"), text.alias("text"))
    prints = stored(fingerprints(rows, "row", "text", shingle_words).select("row.*", "print"), "simhash")
    distinct = prints.select("print").distinct()
    groups = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "print")
    return prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))


def near_duplicates(documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest doc_id that a document reaches over links.  Texts without words, NULL ones
    included, have fingerprint 0 and link like all others.  Equal fingerprints are compared once, however many rows
    share them.  Rows without doc_id join components but never name one; a component without any id has NULL.
    """
    grouped = _grouped(documents, radius, shingle_words)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS,
                         whole_text: str | None = None) -> DataFrame:
    """``documents`` with one row of each component: that of the smallest doc_id, a missing one coming last.

    ``whole_text`` names a column with the text as it was before parts of it were removed, NULL where none were.
    Documents are then compared by that text, and the column is left out of the result.
    """
    text = F.col("text") if whole_text is None else F.coalesce(whole_text, "text")
    at = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    grouped = _grouped(documents, radius, shingle_words, text)
    first = grouped.groupBy("component").agg(F.min(at).alias("first")).select("first")
    names = [name for name in documents.columns if name != whole_text]
    rows = documents.select(F.struct(*names).alias("row"), F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(text).alias("text_key")).alias("at"))
    kept = rows.join(first, rows.at == F.col("first"), "left_semi")
    return kept.dropDuplicates(["at"]).select("row.*")
