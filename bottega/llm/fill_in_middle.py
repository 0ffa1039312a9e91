"""Fill-in-the-middle training texts, put together by a secondary sort.

Some documents are cut in three and rearranged, so that a model learns to write the middle from what surrounds it.
Every document is emitted in pieces of whole tokens, keyed by document and position in the output.  Spark deals the
pieces by document and sorts them inside each task (``repartition`` with ``sortWithinPartitions``), so that a text
streams through a digest in output order.  For restoration the same pieces are sorted again, inside their tasks, by
the section that the output's own markers give them.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bottega.llm.pieces import by_row, in_order, map_rows, numbered_texts

# A token is a word with the white space before it, or white space at the end of the text.
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # in the order of the original text

# Tokens of a piece, and how many pieces a section has room for.
PIECE_TOKENS = 4096
SECTION_PLACES = 2**30

FACTS = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
         StructField("middle_chars", LongType())]


def _pieces(text: str, ends: np.ndarray, first: int, last: int) -> list[str]:
    """Tokens ``first`` to ``last`` of a text in pieces of bounded token count."""
    cuts = [*range(first, last, PIECE_TOKENS), last]
    return [text[ends[a]:ends[b]] for a, b in zip(cuts, cuts[1:])]


def arrange(text: str, draws: tuple[int, int, int, int], share: int, suffix_first: int) -> tuple[tuple, list[str]]:
    """The facts of one output (token count, form, characters of prefix and middle) and its pieces in order."""
    ends = np.fromiter((0, *(found.end() for found in TOKEN.finditer(text))), dtype=np.int64)
    n = len(ends) - 1
    if not text or any(marker in text for marker in SECTIONS) or draws[2] % 100 >= share:
        return (n, "plain", None, None), _pieces(text, ends, 0, n) or [""]
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = _pieces(text, ends, 0, a), _pieces(text, ends, a, b), _pieces(text, ends, b, n)
    facts = int(ends[a]), int(ends[b] - ends[a])
    if draws[3] % 100 < suffix_first:
        return (n, "spm", *facts), [SUFFIX, *suffix, PREFIX, *prefix, MIDDLE, *middle]
    return (n, "psm", *facts), [PREFIX, *prefix, SUFFIX, *suffix, MIDDLE, *middle]


def fill_in_middle(documents: DataFrame, keep: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """The rearranged texts as ordered pieces: ``row`` (a number), ``position``, ``piece``, ``kept`` (the id),
    ``n``, ``form``, ``prefix_chars`` and ``middle_chars``; joined in order, they are the output.

    About ``share`` in 100 texts are cut at two random token boundaries, ``suffix_first`` in 100 of them in the form
    ``<S>suffix<P>prefix<M>middle`` (spm), the others as ``<P>prefix<S>suffix<M>middle`` (psm).  Choices follow from
    ``seed`` and the id alone.  Empty and NULL texts and texts that hold a marker stay as they are (plain), with NULL
    section lengths.  Rows without an id draw as if it were empty.  Repeated rows stay repeated, and other columns
    are not read.  Documents come from files or another source that gives its rows in a fixed order.  The pieces of
    one document lie in one task, in order.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("kept").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = numbered_texts(documents, keep, text).select("*", *draws)
    schema = StructType([rows.schema["row"], StructField("position", LongType()), StructField("piece", StringType()),
                         rows.schema["kept"], *FACTS])

    def cut(found):
        for row, whole, kept, *numbers in found:
            facts, pieces = arrange(whole, numbers, share, suffix_first)
            yield from ((row, position, piece, kept, *facts) for position, piece in enumerate(pieces))

    return in_order(map_rows(rows, schema, cut))


def joined_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its output as one ``text``, for outputs that fit in a row."""
    schema = StructType([pieces.schema["kept"], *FACTS, StructField("text", StringType())])

    def join(rows):
        return ((*first[3:], "".join([first[2], *(piece[2] for piece in others)])) for first, others in by_row(rows))

    return map_rows(pieces, schema, join)


def digest_and_restore(pieces: DataFrame) -> DataFrame:
    """Per document its facts, ``output_sha256`` and ``restored_sha256``: digests of the output and of the text
    rebuilt from it.

    Takes the ordered pieces of ``fill_in_middle``.  Restoration knows the output and its form only: the markers tell
    which section a piece belongs to, and sorting by section brings back the text.  Nothing is shuffled for that.
    """
    known = [pieces.schema["kept"], *FACTS, StructField("output_sha256", StringType())]
    parted = StructType([*pieces.schema[:3], *known])

    def digest(rows):
        for first, others in by_row(rows):
            section, output = 0, hashlib.sha256()
            for row, position, piece, _, _, form, *_ in chain([first], others):
                output.update(piece.encode())
                if form != "plain" and piece in SECTIONS:
                    section = SECTIONS[piece] * SECTION_PLACES
                else:
                    yield row, section + position, piece, *[None] * len(known)
            yield first[0], -1, None, *first[3:], output.hexdigest()

    def restore(rows):
        for first, others in by_row(rows):
            restored = hashlib.sha256()
            for piece in others:
                restored.update(piece[2].encode())
            yield *first[3:], restored.hexdigest()

    sections = map_rows(pieces, parted, digest).sortWithinPartitions("row", "position")
    return map_rows(sections, StructType([*known, StructField("restored_sha256", StringType())]), restore)
