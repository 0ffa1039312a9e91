"""Document probabilities from a subword lattice.

A word can be spelled by many sequences of vocabulary pieces.  Under a unigram model of pieces its probability is the
sum over all of them, found by a forward recursion over the word's bytes in log space.  The vocabulary is an existing
one; its pieces start with the probabilities their order in it suggests, and each round of fitting replaces these by
how often a piece is expected in the distinct training words.

Words seen in training are pieces, too: each adds an arc that spans the word, with its count less a discount.  The
discounts together are the share of the spellings in smaller pieces, so all probabilities still sum to one.  A fixed
number of the most frequent ones are also pieces of other words.  A document's probability is the product over its words
and its end, and every distinct word is scored only once.

The same word table gives the add-one word model that the lattice is measured against.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from bottega.llm.batches import map_texts, stored

# Rounds of fitting, and the longest piece in bytes that the lattice uses.
ROUNDS = 2
LONGEST_PIECE = 16

# Training words that join the vocabulary, whatever the size of the corpus.
VOCABULARY_WORDS = 20_000

# Frequent words whose scores every worker holds; those of all others are joined.
WORDS_IN_MEMORY = 400_000

# A word starts with a space, as in the vocabulary; its end is a piece of its own.
WORD_START = b" "

# An odd multiplier for hashing strings of bytes: 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15
MASK = 2**64 - 1


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


class PieceLattice:
    """Unigram probabilities of pieces, and sums over all ways to spell words with them."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray, end_weight: float):
        """``pieces`` holds every single byte, so each word has a spelling; weights are relative frequencies."""
        total = weights.sum() + end_weight
        self.pieces, self.logs, self.end = pieces, np.log(weights / total), float(np.log(end_weight / total))
        hashes = np.array([self._hash(piece) for piece in pieces], dtype=np.uint64)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self.longest = max(map(len, pieces))

    @classmethod
    def from_vocabulary(cls, ranks: dict[bytes, int]) -> PieceLattice:
        """Start from an ordered vocabulary: a piece is as frequent as the inverse of its place in it.

        Pieces with white space after their first byte can't occur in a word and are left out.
        """
        usable = {piece: rank for piece, rank in ranks.items()
                  if len(piece) <= LONGEST_PIECE and (len(piece) == 1 or len((b"_" + piece[1:]).split()) == 1
                                                      and not piece[1:].endswith((b" ", b"\t", b"\n", b"\r")))}
        pieces = sorted(usable, key=usable.__getitem__)
        weights = 1.0 / (np.arange(len(pieces)) + len(WORD_START) + 1)
        return cls(pieces, weights, float(weights.sum()) / 4)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * MULTIPLIER + byte + 1) & MASK
        return value

    def _arcs(self, table: np.ndarray):
        """Every arc of the lattices of equally long words: start, end, the words that have it, and their pieces."""
        length = table.shape[1]
        multiplier = np.uint64(MULTIPLIER)
        for start in range(length):
            value = np.zeros(len(table), dtype=np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                value = value * multiplier + table[:, end - 1] + np.uint64(1)
                at = np.searchsorted(self._hashes, value)
                at[at == len(self._hashes)] = 0
                has = np.flatnonzero(self._hashes[at] == value)
                if len(has):
                    yield start, end, has, self._order[at[has]]

    def log_probabilities(self, table: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithms of the probabilities of equally long words (rows of bytes).

        Adds to ``expected``, if given, how often each piece is expected in these words.
        """
        rows, length = table.shape
        forward = np.full((length + 1, rows), -np.inf)
        forward[0] = 0.0
        arcs = []
        for start, end, has, pieces in self._arcs(table):
            forward[end, has] = np.logaddexp(forward[end, has], forward[start, has] + self.logs[pieces])
            if expected is not None:
                arcs.append((start, end, has, pieces))
        if expected is not None:
            backward = np.full((length + 1, rows), -np.inf)
            backward[length] = 0.0
            for start, end, has, pieces in reversed(arcs):
                onward = self.logs[pieces] + backward[end, has]
                share = np.exp(forward[start, has] + onward - forward[length, has])
                expected += np.bincount(pieces, share, minlength=len(expected))
                backward[start, has] = np.logaddexp(backward[start, has], onward)
        return forward[length] + self.end

    def score_words(self, found: list[bytes], expected: np.ndarray | None = None) -> np.ndarray:
        """``log_probabilities`` of words of any lengths."""
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        scores = np.zeros(len(found))
        for length in np.unique(lengths):
            here = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // (int(length) + 1) // 8)
            for first in range(0, len(here), step):
                part = here[first:first + step]
                table = np.frombuffer(b"".join(WORD_START + found[i] for i in part), dtype=np.uint8)
                table = table.reshape(len(part), -1).astype(np.uint64)
                scores[part] = self.log_probabilities(table, expected)
        return scores


def count_words(documents: DataFrame) -> DataFrame:
    """Every ``word`` and its ``trained`` count in the documents marked ``training``, 0 if only others have it."""
    def count(batches):
        seen = Counter()

        def rows():
            held = pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())],
                                              names=["word", "trained"])
            seen.clear()
            return held

        for batch in batches:
            for text, training in zip(batch["text"], batch["training"].to_pylist(), strict=True):
                found = words(text.as_py())
                seen.update(found if training else dict.fromkeys(found, 0))
                if len(seen) > 500_000:
                    yield rows()
        yield rows()

    counted = documents.select("text", "training").mapInArrow(count, "word binary, trained long")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"))


def fit(counts: DataFrame, distinct: int, ranks: dict[bytes, int], rounds: int = ROUNDS) -> PieceLattice:
    """Fit the pieces of a vocabulary to all ``distinct`` training words by expectation maximisation."""
    model = PieceLattice.from_vocabulary(ranks)
    trained = counts.filter(F.col("trained") > 0).select("word")
    for _ in range(rounds):
        held = counts.sparkSession.sparkContext.broadcast(model)

        def expect(batches, held=held):
            model = held.value
            expected = np.zeros(len(model.pieces))
            for batch in batches:
                model.score_words(batch["word"].to_pylist(), expected)
            used = np.flatnonzero(expected)
            yield pa.RecordBatch.from_pydict({"piece": used, "n": expected[used]})

        found = trained.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        weights = np.full(len(model.pieces), 0.01)  # a piece never expected keeps a small chance
        for row in found:
            weights[row.piece] += row.n
        model = PieceLattice(model.pieces, weights, distinct + 0.01)
    return model


@dataclass
class TrainingCounts:
    """Sums over the training documents; their ends count as tokens, all of one kind."""

    ends: int
    tokens: int
    words: int  # distinct
    discount: float

    @classmethod
    def of(cls, counts: DataFrame, ends: int) -> TrainingCounts:
        trained = F.col("trained")
        total, distinct, once, twice = counts.agg(
            F.sum(trained), F.count_if(trained > 0), F.count_if(trained == 1), F.count_if(trained == 2)).first()
        return cls(ends, (total or 0) + ends, distinct, once / (once + 2 * twice) if once else 0.5)

    def base(self, count):
        """Add-one log10 probability of a token seen ``count`` times."""
        return np.log10((count + 1) / self.cells)

    @property
    def cells(self) -> int:
        """What the add-one model divides by."""
        return self.tokens + self.words + (self.ends > 0) + 1

    def with_whole_words(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of words: their own arcs and the sum over their spellings in smaller pieces."""
        if not self.words:
            return spelled / np.log(10)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(count - self.discount, 0))
        both = np.logaddexp(whole, np.log(self.discount * self.words) + spelled)
        return (both - np.log(self.tokens)) / np.log(10)


def _word_scores(counts: DataFrame, model: PieceLattice, training: TrainingCounts) -> DataFrame:
    """``word``, ``trained`` and ``lattice``, the log10 probability of every word under the lattice."""
    held = counts.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            spelled = held.value.score_words(batch["word"].to_pylist())
            lattice = training.with_whole_words(batch["trained"].to_numpy(), spelled)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["trained"], pa.array(lattice)],
                                             names=["word", "trained", "lattice"])

    return counts.mapInArrow(score, "word binary, trained long, lattice double")


def least_count(counts: DataFrame, size: int) -> int:
    """The smallest power of two that at most ``size`` words reach with their training count."""
    bars = [2**power for power in range(63)]
    reached = counts.agg(*[F.count_if(F.col("trained") >= bar).alias(f"b{bar}") for bar in bars]).first()
    return next(bar for bar, words_above in zip(bars, reached, strict=True) if words_above <= size)


def add_up(documents: DataFrame, scored: DataFrame, training: TrainingCounts, end: tuple[int, float, float],
           in_memory: int = WORDS_IN_MEMORY) -> DataFrame:
    """``doc_id``, ``training``, ``n_tokens`` and the sums of ``known``, ``base`` and ``lattice`` for every document.

    ``scored`` holds the scores of words, ``end`` those of a document's end.  The most frequent words are looked up in
    memory and the others joined, which gives the same sums.
    """
    frequent = F.col("trained") >= least_count(scored, in_memory)
    found = scored.filter(frequent).toArrow()
    trained = found["trained"].to_numpy()
    # The last row stands for all words that are joined later.
    scores = np.zeros((len(trained) + 1, 3))
    scores[:-1] = np.stack([trained > 0, training.base(trained), found["lattice"].to_numpy()], axis=1)
    held = documents.sparkSession.sparkContext.broadcast((found["word"].to_pylist(), scores))

    def prepare():
        names, scores = held.value
        places = {name: place for place, name in enumerate(names)}

        def score(text):
            found = words(text)
            at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
            known, base, lattice = scores[at].sum(axis=0) + end
            rare = Counter(found[place] for place in np.flatnonzero(at < 0))
            return len(found) + 1, int(known), float(base), float(lattice), list(rare), list(rare.values())

        return lambda texts: list(zip(*map(score, texts), strict=True))

    fields = [StructField("n_tokens", LongType()), StructField("known", LongType()), StructField("base", DoubleType()),
              StructField("lattice", DoubleType()), StructField("word", ArrayType(BinaryType())),
              StructField("times", ArrayType(LongType()))]
    rows = documents.select(F.struct("doc_id", "training", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    partial = stored(map_texts(rows, "id", "text", fields, prepare).select("id.*", *[f.name for f in fields]),
                     "lattice_lm")
    joined = partial.select("row", F.inline(F.arrays_zip("word", "times"))).join(scored.filter(~frequent), "word")
    base = F.log10((F.col("trained") + 1) / training.cells)
    rest = joined.groupBy("row").agg(
        F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * base).alias("rare_base"), F.sum(F.col("times") * F.col("lattice")).alias("rare_lattice"))
    whole = partial.select("doc_id", "training", "row", "n_tokens", "known", "base", "lattice").join(rest, "row", "left")
    return whole.select("doc_id", "training", "n_tokens", *[
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name) for name in ("known", "base", "lattice")])


def score_documents(documents: DataFrame, ranks: dict[bytes, int], rounds: int = ROUNDS) -> DataFrame:
    """Score every row of (doc_id, text, training); the rows marked ``training`` are what both models learn from.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (add-one word model) and ``score`` (lattice), both log10 probabilities of the
    whole text.  No text outside the training rows changes the score of another.  NULL and empty texts are scored as
    their end alone.  Repeated rows count, and stay, repeated.
    """
    counts = stored(count_words(documents), "lattice_lm")
    ends = documents.filter("training").count()
    training = TrainingCounts.of(counts, ends)
    pieces = counts.filter(F.col("trained") > 0).orderBy(F.desc("trained"), "word").limit(VOCABULARY_WORDS)
    vocabulary = dict(ranks)
    for row in pieces.select("word").collect():
        vocabulary.setdefault(WORD_START + bytes(row.word), len(vocabulary))
    model = fit(counts, training.words, vocabulary, rounds)
    scored = stored(_word_scores(counts, model, training), "lattice_lm")

    end = (int(ends > 0), float(training.base(ends)), float(np.log10(max(ends, 1) / max(training.tokens, 1))))
    return add_up(documents, scored, training, end).select(
        "doc_id", "training", "n_tokens", F.col("known").alias("n_known"),
        F.lit(training.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        F.col("lattice").alias("score"))
