"""Exact token counts, also for documents too long to encode in one piece.

Encoders work on a whole text at a time and their memory grows with it.  A huge document is therefore encoded in
overlapping chunks with offsets.  Two neighbouring chunks are spliced at a boundary inside their overlap where both
end a token and where the tokenizer always starts afresh: before a space that follows visible text.  Everything left
of it is counted in the first chunk, everything right of it in the second.  If the overlap holds no such boundary,
it is widened; a text without any is encoded whole.

Ordinary documents are cut at the same kind of boundary, and each distinct stretch between two of them is encoded
once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from bottega.llm.batches import map_texts

# Characters of a chunk, and by how many the next one overlaps it at first.
CHUNK = 32_768
OVERLAP = 256

# Stretches whose counts a worker remembers, from one task to the next, before it starts afresh.
REMEMBERED = 1_000_000

STABLE_BOUNDARY = re.compile(r"(?<=\S)(?= )")


class TokenCounter:
    """Counts the tokens of texts as a tokenizer file's own library gives them."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self._counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        return self._count_stretches(text) if len(text) <= self.chunk else self._count_chunks(text)

    def _count_stretches(self, text: str) -> int:
        stretches = STABLE_BOUNDARY.split(text)
        if new := set(stretches).difference(self._counts):
            if len(self._counts) > REMEMBERED:
                self._counts, new = {}, set(stretches)
            new = list(new)
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self._counts.update(zip(new, map(len, encoded)))
        return sum(map(self._counts.__getitem__, stretches))

    def _spans(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        encoded = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, start + b) for a, b in encoded.offsets]

    def _count_chunks(self, text: str) -> int:
        total, spliced = 0, 0  # tokens left of the last splice, and where that is
        start, end = 0, self.chunk
        left = self._spans(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                next_start = max(start, end - overlap)
                next_end = min(len(text), next_start + max(self.chunk, 2 * overlap))
                right = self._spans(text, next_start, next_end)
                at = self._splice(text, left, right, max(spliced, next_start), end)
                if at is not None or next_start == start and next_end == len(text):
                    break
                overlap *= 2
            if at is None:  # the chunk has grown to the whole rest
                left, end = right, next_end
                break
            total += sum(spliced <= a < at for a, _ in left)
            left, spliced, start, end = right, at, next_start, next_end
        return total + sum(a >= spliced for a, _ in left)

    @staticmethod
    def _splice(text: str, left: list, right: list, after: int, before: int) -> int | None:
        """The last stable boundary between two positions at which both chunks end a token."""
        shared = {b for _, b in left if after < b < before} & {b for _, b in right if after < b < before}
        return max((at for at in shared if text[at] == " " and not text[at - 1].isspace()), default=None)


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, chunk: int, overlap: int) -> TokenCounter:
    """The counter of this worker process, which serves one task after another."""
    return TokenCounter(tokenizer_json, chunk, overlap)


def count_tokens(frame: DataFrame, tokenizer_file: str, limit: int, keep: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row: ``keep``, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` (more than ``limit`` tokens).

    No begin, end or padding tokens are counted; a special token's string inside a text is that token, as the
    library has it.  NULL and empty texts have 0 bytes and 0 tokens.  Repeated rows stay repeated.  The tokenizer
    must start a new token at each space that follows visible text, as byte-level BPE does.
    """
    tokenizer = frame.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def prepare():
        counter = _counter(tokenizer.value, chunk, overlap)

        def work(texts):
            return [len((text or "").encode()) for text in texts], [counter.count(text or "") for text in texts]

        return work

    counted = map_texts(frame, keep, text, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())],
                        prepare)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
