"""Sinks: table overwrite, dated report copies, headed exports and retention."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bottega.functions.text import strip_controls
from bottega.sources import tables
from bottega.sources.live import LiveTables

log = logging.getLogger(__name__)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Truncate-and-load: write ``df`` to ``path`` and return the stored table.

    Reading the stored copy back cuts the lineage, so later steps start from
    the written files and an executor loss never replays the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def scrub_controls(df: DataFrame) -> DataFrame:
    """Strip ASCII control characters from every string column, as exports do."""
    return df.select(
        *[strip_controls(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
          for f in df.schema.fields]
    )


def publish_dated(df: DataFrame, root: str, report: str, day: dt.date) -> DataFrame:
    """Store one copy of a report for ``day``; a same-day rerun replaces that copy only.

    Each report is a live table under ``root`` with one bucket per day, so other days
    stay untouched; an empty report replaces the day's copy as well and is
    warned about.  Control characters are stripped on the way out.  Returns
    the stored copy.
    """
    copies = LiveTables(df.sparkSession, root)
    copies.replace(report, scrub_controls(df), str(day), only=[f"b{day}"])
    copy = copies.read(report, [f"b{day}"]).withColumns({"report": F.lit(report), "report_date": F.lit(day)})
    if copy.isEmpty():
        log.warning("report %s for %s is empty", report, day)
    return copy


def published_copies(spark: SparkSession, root: str) -> DataFrame:
    """The (report, report_date) copies present in a publication folder."""
    copies = LiveTables(spark, root)
    rows = [(report, dt.date.fromisoformat(bucket[1:])) for report in tables.list_dir(spark, root)
            for bucket in copies.buckets(report)]
    return spark.createDataFrame(rows, "report string, report_date date")


def retained_reports(copies: DataFrame, keep: dict[str, int], default: int = 10) -> DataFrame:
    """Copies that survive pruning: per report, those among its ``n`` newest distinct dates."""
    n = F.coalesce(*[F.when(F.col("report") == r, F.lit(k)) for r, k in keep.items()], F.lit(default))
    dates = copies.select("report", "report_date").distinct()
    ranked = dates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("report").orderBy(F.col("report_date").desc())))
    return ranked.filter(F.col("rank") <= n).drop("rank")


def prune_copies(spark: SparkSession, root: str, keep: dict[str, int], default: int = 10) -> DataFrame:
    """Retire dated copies beyond the newest ``n`` per report and return the survivors.

    A retired copy is gone from the publications; its files stay, as a reader may still use them.
    """
    copies = published_copies(spark, root)
    kept = retained_reports(copies, keep, default)
    retired: dict[str, list[str]] = {}
    for row in copies.join(kept, ["report", "report_date"], "left_anti").collect():  # a row per report and day
        retired.setdefault(row.report, []).append(f"b{row.report_date}")
    for report, buckets in retired.items():
        LiveTables(spark, root).retire(report, buckets)
    return kept


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Export a result as headed CSV under ``path/csv``, replacing the previous export.

    The rows are first stored exactly as Parquet under ``path/table`` and the
    CSV is written from that copy, which is what is returned: CSV cannot tell
    an empty text from a missing one on the way back in.  White space is kept
    in the CSV too (a rate table ' B' must stay ' B').
    """
    stored = overwrite_table(df, f"{path}/table")
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    stored.write.mode("overwrite").options(**exact).csv(f"{path}/csv")
    return stored
