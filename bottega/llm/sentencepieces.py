"""Sentencepiece encoding and decoding by a table of distinct words.

A piece of the vocabulary never reaches across the marker that stands for white space, so a text's ids are those of
its marked words, one after another.  Each distinct word of the corpus is segmented once.  Common words form a table
of bounded size that every worker holds; a text is written as the numbers of its words in that table.  All other words
are dealt by word, segmented once where they meet, and their ids return to their positions in the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from itertools import repeat
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from bottega.llm.batches import stored
from bottega.llm.pieces import by_row, chunks, in_order, map_rows, numbered_texts

MARKER = "▁"
REPEATED_MARKERS = re.compile(f"{MARKER}({MARKER}*[^{MARKER}]*)")

# Appended to a serialised model, this sets the normaliser (field 3) to add no marker before a text (3) and to keep
# repeated ones (4): words then are encoded as they stand.
AS_IT_STANDS = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])

# Common words that every worker holds, their greatest length, and how finely their counts are told apart.
TABLE_WORDS = 1_000_000
TABLE_WORD_CHARS = 64
COUNT_STEPS = 16

# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1_000_000

# Words handled at once, in one call of the library.
WORDS_AT_ONCE = 512


def read_model(path: str) -> bytes:
    """A serialised model whose pieces keep to single words, which this encoder needs."""
    model = Path(path).read_bytes()
    processor = _processor(model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if processor.normalize("a") != f"{MARKER}a" or any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError(f"{path}: pieces reach across white space, or texts don't begin with its marker")
    return model


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def word_splitter(model: bytes) -> Callable[[str], list[str]]:
    """A function that gives the words of a text, each without the marker that it begins with."""
    normalize = _processor(model).normalize

    def split(text: str) -> list[str]:
        spelled = normalize(text)
        words = spelled.split(MARKER)[1:]
        return REPEATED_MARKERS.findall(spelled) if "" in words else words

    return split


def id_type(processor) -> str:
    """The smallest integers that hold every id."""
    return "<u2" if processor.get_piece_size() <= 2**16 else "<u4"


def word_segmenter(model: bytes) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the packed ids of words."""
    processor = _processor(model + AS_IT_STANDS)
    packed = id_type(processor)
    return lambda words: [np.asarray(ids, dtype=packed).tobytes() for ids in processor.encode(
        [MARKER + word for word in words], num_threads=1)]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with all their lowest bytes first, then all the next ones, and so on."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class WordTable:
    """Words and their ids, packed tightly, as each worker holds them."""

    def __init__(self, words: list[str], ids: list[bytes]):
        self._words, self._ids = MARKER.join(words), b"".join(ids)
        self._ends = np.cumsum([0, *map(len, ids)])

    def words(self) -> list[str]:
        return self._words.split(MARKER) if self._words else []

    def ids(self) -> list[bytes]:
        ends = self._ends.tolist()
        return [self._ids[start:end] for start, end in zip(ends, ends[1:])]


def common_words(texts: DataFrame, model: bytes, size: int) -> WordTable:
    """At most ``size`` of the most frequent words, the most frequent first.

    Words that no task meets twice are left out, as are very long ones and those with repeated markers.
    """
    def count(rows):
        split, counts = word_splitter(model), Counter()
        for text, in rows:
            counts.update(split(text))
            if len(counts) > COUNTED_AT_ONCE:
                yield from repeated(counts)
                counts.clear()
        yield from repeated(counts)

    def repeated(counts):
        return ((word, n) for word, n in counts.items() if n > 1 and 0 < len(word) <= TABLE_WORD_CHARS and MARKER not in word)

    def segment(rows):
        ids_of = word_segmenter(model)
        for part in chunks(rows, WORDS_AT_ONCE):
            yield from ((*row, ids) for row, ids in zip(part, ids_of([word for word, _ in part]), strict=True))

    counted = map_rows(texts.select("text"), StructType([StructField("word", StringType()), StructField("n", LongType())]),
                       count, WORDS_AT_ONCE)
    level = F.floor(F.log2("n") * COUNT_STEPS).alias("level")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).select("word", "n", level), "common_words")
    lowest, held = None, 0
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():  # a thousand levels at most
        held += row["count"]
        if held > size:
            break
        lowest = row.level
    chosen = words.filter(F.lit(lowest is not None) & (F.col("level") >= (lowest or 0))).select("word", "n")
    table = map_rows(chosen, StructType([*chosen.schema, StructField("ids", BinaryType())]), segment, WORDS_AT_ONCE).toArrow()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    return WordTable(table["word"].to_pylist(), table["ids"].to_pylist())


def encode_texts(frame: DataFrame, model: bytes, keep: str = "doc_id", text: str = "text",
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """Encode every text as the sentencepiece library does, with begin and end ids: ``keep``, ``n_tokens`` and
    ``token_ids`` (packed little-endian unsigned 32-bit integers).

    ``model`` comes from ``read_model``.  NULL and empty texts consist of the begin and end ids.  Strings that look
    like control pieces are ordinary text.  Repeated rows stay repeated, and other columns are not read.  A text may be
    of any length that Spark can hold; ``table_words`` changes the speed only.  The table is read
    more than once, from files or another source that gives its rows in a fixed order.
    """
    texts = numbered_texts(frame, keep, text)
    table = frame.sparkSession.sparkContext.broadcast(common_words(texts, model, table_words))
    row, position = texts.schema["row"], StructField("position", LongType())
    kept = StructField("kept", texts.schema["kept"].dataType)
    pieces = StructType([row, position, StructField("ids", BinaryType()), kept])
    encoded = StructType([kept, StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])

    def other_words(rows):
        split, common = word_splitter(model), set(table.value.words())
        for row, text in rows:
            yield from ((row, at, word) for at, word in enumerate(split(text)) if word not in common)

    def segment(rows):
        ids_of, last = word_segmenter(model), {}
        for part in chunks(rows, WORDS_AT_ONCE):
            new = list({word for _, _, word in part}.difference(last))
            known = last | dict(zip(new, ids_of(new), strict=True))
            yield from ((row, at, known[word], None) for row, at, word in part)
            last = {part[-1][2]: known[part[-1][2]]}  # its copies may go on

    def write(rows):
        split, numbers = word_splitter(model), {word: number for number, word in enumerate(table.value.words())}
        for row, text, kept in rows:
            found = split(text)
            found = np.fromiter(map(numbers.get, found, repeat(len(numbers))), dtype="<u4", count=len(found))
            yield row, -1, pack_numbers(found), kept

    def join(rows):
        processor, common = _processor(model), [*table.value.ids(), b""]
        packed = id_type(processor)
        begin, end = (np.asarray([i], dtype=packed).tobytes() for i in (processor.bos_id(), processor.eos_id()))
        for (_, _, written, kept), others in by_row(rows):
            numbers = unpack_numbers(written)
            found = list(map(common.__getitem__, numbers.tolist()))
            for at, other in zip(np.flatnonzero(numbers == len(common) - 1).tolist(), others, strict=True):
                found[at] = other[2]
            ids = np.frombuffer(b"".join([begin, *found, end]), dtype=packed)
            yield kept, len(ids), ids.astype("<u4").tobytes()

    elsewhere = map_rows(texts.select("row", "text"), StructType([row, position, StructField("word", StringType())]),
                         other_words, WORDS_AT_ONCE)
    returned = map_rows(elsewhere.repartition("word").sortWithinPartitions("word"), pieces, segment, WORDS_AT_ONCE)
    joined = map_rows(in_order(map_rows(texts, pieces, write).unionByName(returned)), encoded, join)
    return joined.withColumnRenamed("kept", keep)


def decode_tokens(frame: DataFrame, model: bytes, keep: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """``keep``, the unchanged ``n_tokens`` and ``token_ids``, and ``decoded``, the library's text for them."""
    schema = StructType([*frame.select(keep, "n_tokens", token_ids).schema, StructField("decoded", StringType())])

    def decode(rows):
        text_of = _processor(model).decode
        return ((*row, text_of(np.frombuffer(row[2], dtype="<u4").tolist())) for row in rows)

    return map_rows(frame.select(keep, "n_tokens", token_ids), schema, decode)
