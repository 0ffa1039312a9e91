"""Find passages of benchmark items in documents by Wu-Manber search over words.

A pattern is a window of consecutive words of an item.  Patterns of one length share a shift table over blocks of
two words: it says how far the search may jump because no pattern can end sooner.  Where it may not jump, the block
is the last one of some pattern; the bucket of that block lists the candidates, which are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from bottega.llm.batches import map_texts, stored

WINDOW = 10

# Benchmark text that is held in a worker's memory at once; a larger benchmark is searched in several passes.
PASS_BYTES = 16_000_000

# Words are runs of digits, letters a to z (A to Z lower-cased) and everything outside ASCII.
WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if chr(byte).isalnum() or byte >= 0x80 else 0x20
    for byte in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber search for many word patterns, each standing for the items that contain it."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            found = words(text)
            length = min(window, len(found))
            for start in range(len(found) - length + 1 if length else 0):
                by_length[length][tuple(found[start:start + length])].add(item)
        self._tables = [self._tables_for(length, patterns) for length, patterns in sorted(by_length.items())]

    @staticmethod
    def _tables_for(length: int, patterns: dict[tuple, set[str]]) -> tuple:
        block = min(2, length)
        farthest = length - block + 1
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, list[tuple[tuple, set[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                shifts[key] = min(shifts.get(key, farthest), length - end)
            buckets[pattern[length - block:]].append((pattern, items))
        return length, block, farthest, shifts, dict(buckets)

    def search(self, text: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """All occurrences: first word, word after the last, and the items of the pattern."""
        found = []
        for length, block, farthest, shifts, buckets in self._tables:
            end = length
            while end <= len(text):
                key = tuple(text[end - block:end])
                if shift := shifts.get(key, farthest):
                    end += shift
                    continue
                window = tuple(text[end - length:end])
                found += [(end - length, end, items) for pattern, items in buckets[key] if pattern == window]
                end += 1
        return found


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in parts of about ``pass_bytes`` bytes of text, read one part at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / pass_bytes))
    for part in range(parts):
        yield [tuple(row) for row in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]


def _search_texts(frame: DataFrame, items: list[tuple[str, str | None]], window: int) -> DataFrame:
    """One pass: ``row``, ``n_words``, ``spans`` and ``items`` for a frame of ``row`` and ``text``."""
    held = frame.sparkSession.sparkContext.broadcast(items)

    def prepare():
        patterns = PatternSearch(held.value, window)

        def work(texts):
            counts, spans, items = [], [], []
            for found in map(words, texts):
                hits = patterns.search(found)
                counts.append(len(found))
                spans.append(merged((start, end) for start, end, _ in hits))
                items.append(sorted(set().union(*(names for _, _, names in hits))))
            return counts, spans, items

        return work

    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    return map_texts(frame, "row", "text", [StructField("n_words", LongType()), StructField("spans", ArrayType(span)),
                                            StructField("items", ArrayType(StringType()))], prepare)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open spans joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["upto"], span["start"]))).alias("words"),
        F.greatest(seen["upto"], span["end"]).alias("upto")), lambda seen: seen["words"])


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, keep: str = "doc_id", text: str = "text",
                         window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document: ``keep``, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted ids) and
    ``spans`` (the words hit, half-open).

    A window is ``window`` consecutive words of an item; an item of fewer words is one window, one without words is
    none.  Items that share an id count as one; a missing id reads as the empty string.  NULL texts have no words.
    Repeated documents stay repeated.
    """
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>"), F.array().cast("array<string>")
    state = documents.select(F.col(keep).alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                             empty[0].alias("spans"), empty[1].alias("items"))
    for number, items in enumerate(_passes(benchmark, pass_bytes)):
        if number:  # each pass ends before the next begins, so a task holds the patterns of one
            state = stored(state, "decontamination")
        carried = state.select(F.struct("*").alias("row"), "text")
        found = _search_texts(carried, items, window)
        state = found.select("row.row", "row.text", "n_words", F.concat("row.spans", "spans").alias("spans"),
                             F.array_union("row.items", "items").alias("items"))
    return state.select(F.col("row").alias(keep), "n_words", _covered(F.col("spans")).alias("n_hit"),
                        F.array_sort("items").alias("items"), "spans")
