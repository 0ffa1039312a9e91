"""Long texts as many small rows: number the rows of a table, bring each one's pieces together, stream them.

Pieces are dealt by row and sorted by position inside each task, so a text of any length passes through a function
piece by piece and never has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bottega.llm.batches import ROWS_AT_ONCE


def numbered_texts(frame: DataFrame, keep: str, text: str) -> DataFrame:
    """``row``, a number of its own for each row, the ``text`` (NULL becomes empty), and the column ``kept``.

    Rows must come in the same order whenever a task runs again or the table is read again, as those of files do.
    """
    return frame.select(F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(keep).alias("kept"))


def in_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a row in one task, sorted there."""
    return pieces.repartition("row").sortWithinPartitions("row", "position")


def by_row(pieces: Iterable[tuple]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """For each row its first piece and an iterator over the others; ``pieces`` begin with row and are sorted."""
    for _, own in groupby(pieces, key=itemgetter(0)):
        yield next(own), own


def chunks(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """The rows in lists of ``size``."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield part


def map_rows(frame: DataFrame, schema: StructType, work: Callable[[Iterator[tuple]], Iterable[tuple]],
             at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Hand each task's rows to ``work`` as one stream of tuples and send on the tuples that it yields.

    They are sent ``at_once`` at a time; small rows go faster in larger numbers.
    """
    def run(batches):
        arrow = to_arrow_schema(schema)
        rows = (row for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE)
                for row in zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns)))
        for part in chunks(work(rows), at_once):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*part), arrow, strict=True)], schema=arrow)

    return frame.mapInArrow(run, schema)
