"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os

import pytest

LONG = " ".join(f"word{i % 977} and-{i % 13}" for i in range(30_000))

# id, text; among them NULL and empty texts, a missing id, a repeated row, a very long text and near copies.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog, again and again until evening comes to the quiet farm."),
    (2, "the QUICK brown fox jumps over the lazy dog, again and again until evening comes to the quiet farm."),
    (3, None), (4, ""), (5, " \t\n "), (6, "naïve café 東京 🙂 <|endoftext|>  two  spaces\r\n"), (6, "same id, other text"),
    (7, LONG), (8, LONG + " end"), (None, "a row without an id"), (9, "repeated row"), (9, "repeated row"),
]

# Columns that share their names with what the operators add.
CLASHING = "score double, row string, kept string, print long, dropped_lines int, n_tokens long, listed boolean"


@pytest.fixture(scope="session")
def odd_documents(spark):
    names = [part.split()[0] for part in CLASHING.split(", ")]
    return spark.createDataFrame([(*row, *[None] * len(names)) for row in ROWS], f"doc_id long, text string, {CLASHING}")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
