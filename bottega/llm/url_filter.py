"""Exact blocklist membership for URLs from a cascade of Bloom filters.

One Bloom filter of the listed hosts answers "listed" for some others, too.  As all hosts of the corpus are known,
those can be looked up: a second filter holds them, a third the listed ones that the second wrongly catches, and so
on until nothing is caught wrongly.  The first level that doesn't know a host then decides, without any error for
every host of the corpus, and pages are judged without a join.

Hosts are dealt to shards by hash and each shard builds its own cascade, so no task sees all hosts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega.llm.batches import stored

# Bits for each key of a level, and the hashes that suit them (ln 2 times the bits).
BITS_PER_KEY = 8
HASHES = 6

# Hosts of a shard on average, and the bytes of cascades that workers hold at once.
SHARD_HOSTS = 100_000
PASS_BYTES = 64_000_000

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, A-Z lower-cased; empty if there is no "://"."""
    rest = F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "#", 1)
    return F.translate(F.regexp_extract(rest, r"(?s)^[^/?]*", 0), ASCII_UPPER, ASCII_LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_parents(host: Column) -> Column:
    """A host and all domains above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key at a level, one column per hash."""
    with np.errstate(over="ignore"):
        steps = np.arange(level * HASHES, (level + 1) * HASHES, dtype=np.uint64)
        mixed = first[:, None] + (second | np.uint64(1))[:, None] * (steps + np.uint64(1))
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
    return (mixed >> np.uint64(11)) % np.uint64(bits)


class Cascade:
    """Levels of Bloom filters over pairs of 64-bit hashes."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, listed: np.ndarray) -> Cascade:
        """``listed`` marks the keys to hold among the whole universe of keys."""
        levels, inside, outside = [], np.flatnonzero(listed), np.flatnonzero(~listed)
        while len(inside):
            bits = np.zeros(max(64, BITS_PER_KEY * len(inside)), dtype=bool)
            level = len(levels)
            bits[_positions(first[inside], second[inside], level, len(bits)).ravel()] = True
            caught = bits[_positions(first[outside], second[outside], level, len(bits))].all(axis=1)
            levels.append(bits)
            inside, outside = outside[caught], inside
        return cls(levels)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        answer = np.zeros(len(first), dtype=bool)
        asked = np.arange(len(first))
        for level, bits in enumerate(self.levels):
            known = bits[_positions(first[asked], second[asked], level, len(bits))].all(axis=1)
            asked = asked[known]
            answer[asked] = level % 2 == 0  # caught by an odd number of levels in a row: listed
        return answer

    def pack(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Cascade:
        return cls([np.unpackbits(np.frombuffer(level, np.uint8, offset=8), count=int.from_bytes(level[:8], "little"))
                    .astype(bool) for level in packed])


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit("second"), key).alias("second")]


def build_cascades(universe: DataFrame, listed: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``levels`` of each shard's cascade, from two one-column tables of keys."""
    keys = universe.toDF("key").select("key", F.lit(False).alias("listed"))
    keys = keys.unionByName(listed.toDF("key").select("key", F.lit(True).alias("listed"))).filter("key is not null")
    keys = keys.groupBy("key").agg(F.max("listed").alias("listed"))
    hashed = keys.select(*_hashes(F.col("key")), "listed").withColumn("shard", F.pmod("first", F.lit(shards)))

    def build(shard: tuple, rows: pa.Table) -> pa.Table:
        first, second = (rows[name].to_numpy().view(np.uint64) for name in ("first", "second"))
        cascade = Cascade.build(first, second, rows["listed"].to_numpy())
        return pa.table({"shard": [shard[0].as_py()], "levels": pa.array([cascade.pack()], pa.list_(pa.binary()))})

    return hashed.groupBy("shard").applyInArrow(build, "shard long, levels array<binary>")


def _membership(held: Broadcast, shards: int) -> Callable:
    """A function of the two hashes of each row's keys: whether a held cascade lists any of them."""
    def any_listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        cascades = {shard: Cascade.unpack(levels) for shard, levels in held.value.items()}
        for batch in batches:
            lengths = batch[0].map(len).to_numpy()
            owner = np.repeat(np.arange(len(lengths)), lengths)
            keys = [np.concatenate([np.empty(0, np.int64), *column]).astype(np.int64) for column in batch]
            shard, answer = keys[0] % shards, np.zeros(len(lengths), dtype=bool)
            for number in np.intersect1d(np.unique(shard), list(cascades)):
                here = shard == number
                listed = cascades[number].holds(*(column[here].view(np.uint64) for column in keys))
                answer[owner[here][listed]] = True
            yield pd.Series(answer)

    return F.pandas_udf(any_listed, "boolean")


def mark_listed(frame: DataFrame, hosts: Column, listed: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add ``listed``: whether any key of the array ``hosts`` is in the one-column table ``listed``.

    Every key that occurs is first gathered into the universe, so the answer is exact.  NULL or empty arrays are
    not listed.  The cascades are held in passes of bounded size.
    """
    universe = stored(frame.select(F.explode(hosts).alias("key")).distinct(), "url_filter")
    shards = max(1, math.ceil(universe.count() / SHARD_HOSTS))
    cascades = stored(build_cascades(universe, listed, shards), "url_filter")
    size = cascades.agg(F.sum(F.aggregate("levels", F.lit(0), lambda a, level: a + F.length(level)))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    keys = F.coalesce(hosts, F.array().cast("array<string>"))
    hashes = [F.transform(keys, lambda key: _hashes(key)[0]), F.transform(keys, lambda key: _hashes(key)[1])]
    frame = frame.withColumn("listed", F.lit(False))
    for part in range(passes):
        if part:  # each pass ends before the next begins, so a task holds the cascades of one
            frame = stored(frame, "url_filter")
        rows = cascades.filter(F.pmod("shard", F.lit(passes)) == part).collect()
        held = frame.sparkSession.sparkContext.broadcast({row.shard: row.levels for row in rows})
        frame = frame.withColumn("listed", F.col("listed") | _membership(held, shards)(*hashes))
    return frame


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    A rule (verdict, host, path) fits its host and all hosts below it, if the path starts with the rule's; the
    longest rule that fits decides.  Without one, ``rule`` is NULL and a page is blocked if its host, or a domain
    above it, is in the one-column table ``listed``.  A NULL url, or one without "://", has an empty host and path.
    """
    parts = pages.select("page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                         F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    host, path = F.col("host"), F.col("path")
    fitting = [F.when(((host == at) | host.endswith("." + at)) & path.startswith(below), F.lit(number))
               for number, (_, at, below) in sorted(enumerate(rules), key=lambda rule: -len(rule[1][1] + rule[1][2]))]
    chosen = F.coalesce(*fitting, F.lit(None).cast("int"))
    names = F.array(*[F.lit(at + below) for _, at, below in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(verdict) for verdict, _, _ in rules]).cast("array<string>")
    judged = mark_listed(parts, with_parents(host), listed).withColumn("number", chosen)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.get(names, F.col("number")).alias("rule"),
                         F.coalesce(F.get(verdicts, F.col("number")), by_list).alias("verdict"))
