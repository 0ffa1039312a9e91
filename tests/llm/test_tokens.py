"""Encoding, decoding and counting tokens agree with the tokenizers' own libraries."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bottega.llm import byte_bpe, token_counts


def test_ids_equal_the_rank_files_own_library_and_decode_to_the_text(odd_documents, no_documents, tokenizer_dir):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = odd_documents.select(F.struct("doc_id", "text").alias("row"), "text")
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(rows, ranks, "row"), ranks).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        text = row.row.text or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(no_documents, ranks), ranks).collect() == []


def test_every_listed_byte_string_is_one_token(tokenizer_dir):
    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(ranks), r"(?s).+")
    for piece, rank in ranks.items():
        try:
            text = piece.decode()
        except UnicodeDecodeError:
            continue
        assert encoder.encode(text) == rank.to_bytes(4, "little")


def test_counts_equal_whole_encodings_whatever_the_chunks(odd_documents, no_documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    rows = odd_documents.select(F.struct("doc_id", "text").alias("row"), "text")
    for chunk, overlap in ((token_counts.CHUNK, token_counts.OVERLAP), (1000, 4)):
        found = token_counts.count_tokens(rows, path, 100, "row", chunk=chunk, overlap=overlap).collect()
        expected = Counter((row.text, len(whole.encode(row.text or "", add_special_tokens=False).ids))
                           for row in odd_documents.collect())
        assert Counter((row.row.text, row.n_tokens) for row in found) == expected
        assert all(row.over_limit == (row.n_tokens > 100) for row in found)
        assert all(row.n_bytes == len((row.row.text or "").encode()) for row in found)
    assert token_counts.count_tokens(no_documents, path, 100).collect() == []


def test_text_without_any_boundary_is_encoded_whole(tokenizer_dir):
    from pathlib import Path

    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    counter = token_counts.TokenCounter(Path(path).read_text(), chunk=50, overlap=5)
    whole = Tokenizer.from_file(path)
    for text in ("x1" * 400, "\n" * 333, " " * 333, "a " * 300, "long" * 60 + " " + "word" * 60, "é" * 200):
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False).ids)
