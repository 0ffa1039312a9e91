"""Stages of the corpus pipeline that depend on each other."""

from __future__ import annotations

import random

import corpus_pipeline


def test_an_edited_copy_is_dropped_although_it_shares_lines(spark):
    # Made up: random syllables, copied with one word changed in two of the lines.
    rng = random.Random(4)
    words = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ra", "so", "ti", "vu") for c in "nslr"]
    lines = [" ".join(rng.choices(words, k=12)) for _ in range(80)]
    edited = [f"new {line}" if at in (20, 60) else line for at, line in enumerate(lines)]
    other = lines[:3] + [" ".join(rng.choices(words, k=12)) for _ in range(80)]
    rows = [(number, "\n".join(text), 0) for number, text in enumerate([lines, edited, other], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    shortened = corpus_pipeline.drop_recurring_lines(spark, docs, "")
    kept = corpus_pipeline.drop_near_duplicates(spark, shortened, "")
    assert kept.columns == docs.columns
    assert {row.doc_id: row.text for row in kept.collect()} == {1: rows[0][1], 3: "\n".join(other[3:])}
