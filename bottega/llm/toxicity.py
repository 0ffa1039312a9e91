"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over words and word stems that tell the classes apart.  Each text is compared with a
bounded set of labelled examples by exact cosine: an inverted index keeps, for every feature and block of examples,
the largest weight, so blocks that cannot reach the best matches so far are skipped.  The nearest examples vote in
proportion to their squared similarity, and votes are turned into probabilities by how often examples with such a
vote, taken from all others, are toxic.  The neighbours are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from bottega.llm.batches import map_texts

# Labelled examples of each class at most, taken in the order of a hash of their ids.
EXAMPLES_PER_CLASS = 4000

# Features at most.  One is used if it is far more frequent in one class: by this factor, and so clearly that chance
# would hardly do it once among many millions of words (chi-squared with one degree of freedom).
FEATURES = 4000
LEAST_RATIO = 3.0
LEAST_CHI_SQUARED = 30.0

NEIGHBOURS = 15
BLOCK = 64
STEM_LETTERS = 5

WORD = re.compile(r"[^\W\d_]+")


def count_features(text: str | None) -> dict[str, int]:
    """Lower-case words and, marked by a hyphen, the beginnings of longer ones, with their counts."""
    counts = Counter(WORD.findall((text or "").lower()))
    stems: Counter = Counter()
    for word, count in counts.items():
        if len(word) > STEM_LETTERS:
            stems[word[:STEM_LETTERS] + "-"] += count
    return counts | stems


@dataclass
class Weights:
    """The features in use, with their inverse document frequencies."""

    position: dict[str, int]
    idf: np.ndarray

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of a text's features; the weights have length 1, or there are none."""
        counts = Counter(WORD.findall((text or "").lower()))
        found: Counter = Counter()
        for word, count in counts.items():
            if (at := self.position.get(word)) is not None:
                found[at] += count
            if len(word) > STEM_LETTERS and (at := self.position.get(word[:STEM_LETTERS] + "-")) is not None:
                found[at] += count
        at = np.fromiter(found, dtype=np.int64, count=len(found))
        weights = (1 + np.log(np.fromiter(found.values(), dtype=np.float64, count=len(found)))) * self.idf[at]
        return at, weights / np.sqrt((weights**2).sum()) if len(at) else weights


class BlockMaxIndex:
    """Exact cosine search over a bounded set of vectors, block by block in the order of what each could reach."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], features: int):
        # Examples with the same strongest feature stand together, which keeps the bounds of most blocks low.
        strongest = [at[weights.argmax()] if len(at) else features for at, weights in vectors]
        self.order = np.argsort(strongest, kind="stable")
        blocks = -(-len(vectors) // BLOCK)
        self.largest = np.zeros((features, blocks))
        entries = [(feature, place, weight) for place, example in enumerate(self.order)
                   for feature, weight in zip(*vectors[example], strict=True)]
        table = np.array(entries or np.empty((0, 3)), dtype=np.float64)
        table = table[np.lexsort((table[:, 1], table[:, 0]))]
        feature, self.place, self.weight = table[:, 0].astype(np.int64), table[:, 1].astype(np.int64), table[:, 2]
        np.maximum.at(self.largest, (feature, self.place // BLOCK), self.weight)
        keys = feature * blocks + self.place // BLOCK
        self.starts = np.searchsorted(keys, np.arange(features * blocks + 1))
        self.blocks = blocks

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0, without ``skip``: their numbers and cosines, best first."""
        best, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        bounds = weights @ self.largest[at]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < cosines[-1]:
                break
            scores = np.zeros(BLOCK)
            for feature, weight in zip(at, weights, strict=True):
                key = feature * self.blocks + block
                here = slice(self.starts[key], self.starts[key + 1])
                scores[self.place[here] - block * BLOCK] += weight * self.weight[here]
            hit = np.flatnonzero(scores)
            numbers, found = self.order[block * BLOCK + hit], scores[hit]
            numbers, found = numbers[numbers != skip], found[numbers != skip]
            best, cosines = np.concatenate([best, numbers]), np.concatenate([cosines, found])
            first = np.lexsort((best, -cosines))[:k]
            best, cosines = best[first], cosines[first]
        return best, cosines


@dataclass
class ToxicityModel:
    """Everything that scoring needs; its size is bounded by the numbers of examples and features."""

    weights: Weights
    index: BlockMaxIndex
    ids: list
    toxic: np.ndarray
    share: np.ndarray  # documents of its class that each example stands for
    votes: np.ndarray
    scores: np.ndarray

    def vote(self, at: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours (-1 without any), the neighbours, and their cosines."""
        best, cosines = self.index.nearest(at, weights, NEIGHBOURS, skip)
        if not len(best):
            return -1.0, best, cosines
        say = cosines**2 * self.share[best]
        return float((say * self.toxic[best]).sum() / say.sum()), best, cosines

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.scores)) if len(self.votes) else 0.0


def calibration(votes: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from votes to the share of toxic documents, by pooling neighbours that would fall."""
    pools: list[list[float]] = []  # toxic documents, all documents, lowest and highest vote
    for vote in np.unique(votes):
        here = votes == vote
        pools.append([float((share * toxic)[here].sum()), float(share[here].sum()), vote, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    edges = [(edge, hits / everything) for hits, everything, low, high in pools for edge in (low, high)]
    return np.array([edge for edge, _ in edges]), np.array([value for _, value in edges])


def _sample(labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` ids of each class, and how many labelled ids each of them stands for."""
    known = labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    parts = [known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(per_class) for toxic in (0, 1)]
    return parts[0].unionByName(parts[1]), {toxic: max(1.0, size / per_class) for toxic, size in sizes.items()}


def _select_features(examples: DataFrame) -> list[str]:
    """Features that tell the classes apart, strongest first."""
    def count(batches):
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(count_features(text).keys())
            for toxic, counts in enumerate(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()),
                     pa.array(list(counts.values()), pa.int64())], names=["feature", "toxic", "n"])

    sizes = examples.agg(F.sum(F.col("toxic")), F.sum(1 - F.col("toxic"))).first()
    many, rest = (float(size or 0) for size in sizes)
    counts = examples.select("text", "toxic").mapInArrow(count, "feature string, toxic int, n long")
    counts = counts.groupBy("feature").agg(F.sum(F.col("n") * F.col("toxic")).cast("double").alias("a"),
                                           F.sum(F.col("n") * (1 - F.col("toxic"))).cast("double").alias("b"))
    a, b = F.col("a"), F.col("b")
    ratio = (a + 0.5) / (many + 1) / ((b + 0.5) / (rest + 1))
    spread = (a + b) * (many + rest - a - b) * many * rest
    chi_squared = F.when(spread > 0, (many + rest) * F.pow(a * rest - b * many, F.lit(2)) / spread).otherwise(0.0)
    useful = counts.withColumn("chi_squared", chi_squared).filter(
        (F.col("chi_squared") >= LEAST_CHI_SQUARED) & ((ratio >= LEAST_RATIO) | (ratio <= 1 / LEAST_RATIO)))
    return [row.feature for row in useful.orderBy(F.desc("chi_squared"), "feature").limit(FEATURES).collect()]


def _document_frequencies(documents: DataFrame, features: list[str]) -> tuple[np.ndarray, int]:
    """In how many of all documents each feature occurs, and the number of documents."""
    held = documents.sparkSession.sparkContext.broadcast({feature: at for at, feature in enumerate(features)})

    def count(batches):
        blank = Weights(held.value, np.ones(len(held.value)))
        seen, rows = np.zeros(len(held.value), dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"]:
                seen[blank.vector(text.as_py())[0]] += 1
        yield pa.RecordBatch.from_pydict({"at": np.arange(-1, len(seen)), "n": np.concatenate([[rows], seen])})

    counted = documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    totals = {row.at: row.n for row in counted.collect()}
    return np.array([totals.get(at, 0) for at in range(len(features))], dtype=np.float64), totals.get(-1, 0)


def fit(documents: DataFrame, labels: DataFrame, corpus: DataFrame | None = None,
        per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Learn from labelled documents: ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``per_class`` examples of each class are kept, so the model stays small; document frequencies are
    counted over all of ``corpus`` (``documents`` unless given).  Labels that are NULL, or of unknown ids, are left
    out; of several labels for one id the toxic one holds.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    chosen, stands_for = _sample(known.filter("id is not null and toxic in (0, 1)"), per_class)
    examples = documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id").cache()
    features = _select_features(examples)
    frequencies, total = _document_frequencies(documents if corpus is None else corpus, features)
    weights = Weights({feature: at for at, feature in enumerate(features)},
                      np.log((total + 1) / (frequencies + 1)) + 1)
    held = documents.sparkSession.sparkContext.broadcast(weights)

    def vectors():
        def work(texts):
            found = [held.value.vector(text) for text in texts]
            return [at.tolist() for at, _ in found], [weights.tolist() for _, weights in found]

        return work

    packed = examples.select(F.struct("id", "toxic").alias("row"), "text")
    fields = [StructField("at", ArrayType(LongType())), StructField("weights", ArrayType(DoubleType()))]
    rows = map_texts(packed, "row", "text", fields, vectors).collect()
    rows.sort(key=lambda row: (row.row.id, row.at, row.weights))
    examples.unpersist()
    toxic = np.array([row.row.toxic for row in rows], dtype=np.float64)
    found = [(np.array(row.at, dtype=np.int64), np.array(row.weights)) for row in rows]
    share = np.array([stands_for[row.row.toxic] for row in rows])
    model = ToxicityModel(weights, BlockMaxIndex(found, len(features)), [row.row.id for row in rows], toxic, share,
                          np.empty(0), np.empty(0))
    return _calibrated(documents, model, found)


def _calibrated(frame: DataFrame, model: ToxicityModel, vectors: list[tuple[np.ndarray, np.ndarray]]) -> ToxicityModel:
    """The model with its votes calibrated on its own examples, each judged by the others."""
    context = frame.sparkSession.sparkContext
    held = context.broadcast((model, vectors))

    def votes(batches):
        model, vectors = held.value
        for batch in batches:
            numbers = batch["id"].to_pylist()
            found = [model.vote(*vectors[number], skip=number)[0] for number in numbers]
            yield pa.RecordBatch.from_pydict({"id": numbers, "vote": found})

    rows = frame.sparkSession.range(len(vectors)).mapInArrow(votes, "id long, vote double").collect()
    found = np.array([row.vote for row in sorted(rows)])
    model.votes, model.scores = calibration(found, model.toxic, model.share)
    return model


def score_texts(documents: DataFrame, model: ToxicityModel, keep: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep``, ``score`` (0 to 1, the probability that the text is toxic) and ``evidence`` for every row.

    ``evidence`` lists the nearest examples with their cosine and label.  Texts without any known feature, empty and
    NULL ones included, get the share of toxic ones among such examples.  Equal texts get equal scores.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = held.value

        def work(texts):
            scores, evidence = [], []
            for vote, best, cosines in (model.vote(*model.weights.vector(text)) for text in texts):
                scores.append(model.score(vote))
                evidence.append([{"example": str(model.ids[number]), "cosine": cosine, "toxic": int(model.toxic[number])}
                                 for number, cosine in zip(best, cosines.tolist(), strict=True)])
            return scores, evidence

        return work

    example = StructType([StructField("example", StringType()), StructField("cosine", DoubleType()),
                          StructField("toxic", LongType())])
    return map_texts(documents, keep, text, [StructField("score", DoubleType()),
                                             StructField("evidence", ArrayType(example))], prepare)
