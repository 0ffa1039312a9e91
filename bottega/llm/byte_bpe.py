"""Byte-level BPE encoding and decoding with a sentencepiece model written from a rank file.

The rank file lists byte strings and their ranks.  Every byte becomes one character, every listed byte string a
piece whose score is its negative rank, and the normaliser leaves text as it is; sentencepiece then merges in rank
order, which gives the ids of the rank file.  Texts are first cut by the vocabulary's split pattern and each match
is encoded by itself.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from bottega.llm.batches import map_texts

# The split pattern that belongs to the rank files, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character FIRST_CHARACTER + b: letters without any special meaning to sentencepiece.
FIRST_CHARACTER = 0x100
BYTE_TO_CHARACTER = {byte: FIRST_CHARACTER + byte for byte in range(256)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Encoded pre-tokens a task remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file (base64 and rank on each line) with their ranks."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(text): int(rank) for text, rank in (line.split() for line in lines if line)}


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 0x7F:
        out.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes(out) + bytes([number])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value % 2**64)


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _piece(text: str, score: float) -> bytes:
    return _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks (which must run from 0 without gaps).

    Field numbers are those of sentencepiece's public model format: 1 pieces (1 text, 2 score, 3 type), 2 training
    settings (3 model type, 40 to 43 special ids), 3 normaliser (1 name, 3 to 5 white-space handling).  The format
    needs a piece for unknown text; it follows the last rank and is never produced, as every byte is a piece.
    """
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[piece] for piece in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    model = bytearray()
    for rank, piece in enumerate(ordered):
        model += _message(1, _piece(piece.decode("latin-1").translate(BYTE_TO_CHARACTER), -rank))
    model += _message(1, _piece("<unk>", 0) + _number(3, 2))
    model += _message(2, _number(3, 2) + _number(40, len(ordered)) + b"".join(_number(f, -1) for f in (41, 42, 43)))
    model += _message(3, _message(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5)))
    return bytes(model)


class Encoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit integers)."""

    def __init__(self, model: bytes, pattern: str):
        import regex
        from sentencepiece import SentencePieceProcessor

        self._split = regex.compile(pattern).findall
        self._model = SentencePieceProcessor(model_proto=model)
        self._vocabulary = {self._model.id_to_piece(i): i for i in range(self._model.get_piece_size() - 1)}
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        pretokens = self._split(text)
        if new := set(pretokens).difference(self._known):
            if len(self._known) > REMEMBERED:
                self._known, new = {}, set(pretokens)
            self._learn(list(new))
        return b"".join(map(self._known.__getitem__, pretokens))

    def _learn(self, pretokens: list[str]) -> None:
        spelled = [text.encode().decode("latin-1").translate(BYTE_TO_CHARACTER) for text in pretokens]
        for text, pieces, ids in zip(pretokens, spelled, self._model.encode(spelled, num_threads=1), strict=True):
            whole = self._vocabulary.get(pieces)  # a listed pre-token is one token, whatever its merges give
            self._known[text] = np.asarray(ids if whole is None else [whole], dtype="<u4").tobytes()


def encode_texts(frame: DataFrame, ranks: dict[bytes, int], keep: str = "doc_id", text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text: ``keep``, ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit integers).

    NULL and empty texts have no tokens.  Strings that look like special tokens are ordinary text.  Repeated rows
    stay repeated.  A text may be of any length that Spark can hold.
    """
    model = frame.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))

    def prepare() -> Callable:
        encoder = Encoder(model.value, pattern)

        def work(texts):
            ids = [encoder.encode(text or "") for text in texts]
            return [len(packed) // 4 for packed in ids], ids

        return work

    return map_texts(frame, keep, text, [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())],
                     prepare)


def decode_tokens(frame: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that packed ids stand for, and drop nothing.  NULL ids stay NULL."""
    model = frame.sparkSession.sparkContext.broadcast(sentencepiece_model(ranks))
    columns = frame.drop("decoded")
    schema = columns.withColumn("decoded", F.lit(b"")).schema
    schema["decoded"].nullable = True
    at = columns.columns.index(token_ids)

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        from sentencepiece import SentencePieceProcessor

        arrow = to_arrow_schema(schema)
        processor = SentencePieceProcessor(model_proto=model.value)
        pieces = [processor.id_to_piece(i).translate(CHARACTER_TO_BYTE).encode("latin-1")
                  for i in range(processor.get_piece_size() - 1)]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [None if packed is None else
                           b"".join(map(pieces.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))
                           for packed in part.column(at).to_pylist()]
                arrays = [column.cast(field.type) for column, field in zip(part.columns, arrow)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(decoded, pa.binary())], schema=arrow)

    return columns.mapInArrow(run, schema)
