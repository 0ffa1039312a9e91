"""Toxicity scores and document probabilities."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bottega.llm import lattice_lm, toxicity


def test_index_finds_the_nearest_by_exact_cosine():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        at = rng.choice(40, size=rng.integers(0, 6), replace=False)
        weights = rng.random(len(at)) + 0.1
        vectors.append((at, weights / np.linalg.norm(weights) if len(at) else weights))
    index = toxicity.BlockMaxIndex(vectors, 40)
    dense = np.zeros((500, 40))
    for row, (at, weights) in enumerate(vectors):
        dense[row, at] = weights
    for number in range(0, 500, 7):
        best, cosines = index.nearest(*vectors[number], 10, skip=number)
        expected = dense @ dense[number]
        expected[number] = 0
        assert np.allclose(cosines, np.sort(expected)[::-1][:10][:len(cosines)])
        assert np.allclose(expected[best], cosines)


def test_held_out_texts_are_told_apart(spark, odd_documents, no_documents):
    # Made up: neutral syllables, and two invented insults that mark half of the texts.
    rng = random.Random(1)
    words = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "so", "ti", "vu")]
    rows = []
    for number in range(400):
        text = rng.choices(words, k=30)
        if number % 2:
            text[rng.randrange(30)] = rng.choice(["Zorgface", "blurghead"])
        rows.append((number, " ".join(text), number % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame.filter("doc_id < 300"), per_class=100)
    scores = {row.doc_id: row for row in toxicity.score_texts(frame.filter("doc_id >= 300"), model).collect()}
    assert all((row.score >= 0.5) == bool(key % 2) for key, row in scores.items())
    assert all(row.evidence for key, row in scores.items() if key % 2)
    assert len({row.score for row in toxicity.score_texts(odd_documents, model).collect()}) == 1
    assert toxicity.score_texts(no_documents, model).collect() == []
    unlabelled = toxicity.fit(frame, frame.limit(0))
    assert {row.score for row in toxicity.score_texts(frame, unlabelled).collect()} == {0.0}


def test_lattice_sums_over_all_spellings():
    pieces = [bytes([byte]) for byte in range(256)] + [b" a", b"ab", b"bc", b"abc"]
    model = lattice_lm.PieceLattice(pieces, np.arange(1.0, len(pieces) + 1), 50.0)
    chance = {piece: math.exp(log) for piece, log in zip(pieces, model.logs, strict=True)}

    def spellings(text):
        return 1.0 if not text else sum(chance[text[:n]] * spellings(text[n:]) for n in range(1, len(text) + 1) if text[:n] in chance)

    words = [b"abc", b"a", b"abcabc", "é".encode(), b"x" * 3]
    expected = [math.log(spellings(b" " + word)) + model.end for word in words]
    assert np.allclose(model.score_words(words), expected)


def test_document_scores(spark, odd_documents, no_documents):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b" qu": 256, b"ick": 257, b"re": 258}
    rows = odd_documents.selectExpr("doc_id", "text", "coalesce(doc_id, 0) <> 2 as training", "score")
    found = lattice_lm.score_documents(rows, ranks).collect()
    assert len(found) == odd_documents.count()
    train = [lattice_lm.words(row.text) + [None] for row in rows.collect() if row.training]
    counts = {}
    for token in (token for text in train for token in text):
        counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    fox = next(row for row in rows.collect() if row.doc_id == 2)
    tokens = lattice_lm.words(fox.text) + [None]
    scored = next(row for row in found if row.doc_id == 2)
    assert scored.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens))
    assert (scored.n_tokens, scored.train_tokens, scored.n_known) == (len(tokens), total, sum(t in counts for t in tokens))
    assert all(row.score < 0 for row in found)
    assert lattice_lm.score_documents(no_documents.selectExpr("doc_id", "text", "true as training"), ranks).collect() == []


def test_sums_are_the_same_for_words_in_memory_and_joined_ones(spark):
    texts = ["the kite flies over the hill a red kite", "kite kite unseen", None]
    documents = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string").withColumn("training", F.lit(True))
    trained = {b"the": 4, b"kite": 3, b"flies": 2, b"over": 1, b"hill": 1, b"a": 1, b"red": 1, b"unseen": 0}
    score = {word: -3.0 - at / 8 for at, word in enumerate(trained)}
    scored = spark.createDataFrame([(bytearray(word), n, score[word]) for word, n in trained.items()],
                                   "word binary, trained long, lattice double")
    training = lattice_lm.TrainingCounts(ends=3, tokens=16, words=7, discount=0.5)
    for in_memory in (0, 2, 100):
        found = lattice_lm.add_up(documents, scored, training, (1, -1.0, -2.0), in_memory).collect()
        for row in found:
            words = lattice_lm.words(texts[row.doc_id - 1])
            assert row.lattice == pytest.approx(sum(score[word] for word in words) - 2)
            assert row.base == pytest.approx(sum(math.log10((trained[word] + 1) / 25) for word in words) - 1)
            assert row.known == sum(trained[word] > 0 for word in words) + 1


def test_held_out_texts_change_no_other_score(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b" ki": 256, b"te": 257}
    texts = ["a red kite over the hill", "the hill is red", "a blue kite", "hill of kites"]

    def scores(*held_out):
        rows = [(at, text, True) for at, text in enumerate(texts)] + [(10 + at, text, False) for at, text in enumerate(held_out)]
        found = lattice_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), ranks)
        return {row.doc_id: row for row in found.collect()}

    plain, other = scores("a green kite", "red"), scores("a green kite", "green green green kite kite " * 50)
    for doc_id in (0, 1, 2, 3, 10):
        assert plain[doc_id].score == pytest.approx(other[doc_id].score, rel=1e-12)
        assert plain[doc_id].base_score == pytest.approx(other[doc_id].base_score, rel=1e-12)
