"""Run a function over the texts of a table, a few rows at a time, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from bottega.sources.tables import new_run_folder

# Texts handed to the function at once: even very long texts then fit in a worker's memory.
ROWS_AT_ONCE = 64

TextFunction = Callable[[list[str | None]], Sequence[list]]


def map_texts(frame: DataFrame, keep: str, text: str, fields: list[StructField],
              prepare: Callable[[], TextFunction]) -> DataFrame:
    """One row per row of ``frame``: the column ``keep`` as it is, then the columns ``fields``.

    ``prepare`` is called once in each task and returns the function that turns a list of texts (None for NULL)
    into one list per field.  ``keep`` may be a struct of a row's columns, which then pass through whatever
    their names are.  Other columns are not read.
    """
    schema = StructType([StructField("kept", frame.schema[keep].dataType), *fields])

    def run(found):
        arrow = to_arrow_schema(schema)
        work = prepare()
        for batch in found:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = work(part.column(1).to_pylist())
                arrays = [part.column(0).cast(arrow.field(0).type)]
                arrays += [pa.array(values, type=field.type) for values, field in zip(made, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    columns = frame.select(F.col(keep).alias("kept"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(run, schema).withColumnRenamed("kept", keep)


def whole_rows(documents: DataFrame) -> DataFrame:
    """Every row as a struct ``row`` beside its ``text``, to pass unchanged through ``map_texts``."""
    return documents.select(F.struct("*").alias("row"), F.col("text"))


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it again.

    The rows then survive lost executors, and later steps read them instead of computing them anew.
    """
    path = new_run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
