"""Versions of keyed rows across repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bottega.operators.common import all_present


def row_versions(rows: DataFrame, keys: list[str], archive: str = "archive", exported: str = "exported_at") -> DataFrame:
    """One row per key and change of its values, with the time it was valid.

    Archives follow each other by their earliest export time, then name.  Equal rows of a key within one archive count
    once; where they differ, the archive says nothing about the key.  Rows without a full key are left out.  Each key
    is first reduced to one row per archive, so the window never holds more rows of a key than there are archives.
    """
    values = [c for c in rows.columns if c not in (*keys, archive, exported)]
    times = rows.groupBy(archive).agg(F.min(exported).alias("_time"))
    held = F.struct(*values)
    states = (rows.filter(all_present(keys)).groupBy(*keys, archive)
              .agg(F.min(held).alias("_values"), F.max(held).alias("_other"))
              .filter(F.col("_values").eqNullSafe(F.col("_other"))).join(times, archive))
    order = Window.partitionBy(*keys).orderBy("_time", archive)
    begins = F.row_number().over(order) == 1
    changed = begins | ~F.col("_values").eqNullSafe(F.lag("_values").over(order))
    started = states.withColumn("_changed", changed).filter("_changed")
    return started.select(*keys, F.row_number().over(order).alias("version"), "_values.*",
                          F.col("_time").alias("valid_from"), F.lead("_time").over(order).alias("valid_to"))
