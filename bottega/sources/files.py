"""File listings: which snapshot or inbox files a job should pick up.

A listing is a DataFrame of file metadata (``file_id, folder, name,
mime_type, created_time, size_bytes``), as returned by the shared-folder
API or by ``spark.read.format("binaryFile")`` without reading content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega import config


def list_snapshots(files: DataFrame, folder: str, name: str | None = None) -> DataFrame:
    """Every file of ``folder``, optionally only those named exactly ``name``."""
    cond = F.col("folder") == folder
    if name is not None:
        cond = cond & (F.col("name") == name)
    return files.filter(cond)


def is_zip(name: Column) -> Column:
    return F.lower(name).endswith(".zip")


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Per folder, the zip file with the greatest lower-cased name (ties: greatest file_id).

    The weekly job picks by name, not by time.  One aggregate per folder:
    no sort of the listing, no window.
    """
    zips = files.filter(is_zip(F.col("name")))
    best = F.max_by(F.struct("file_id", "name", "created_time"), F.struct(F.lower("name"), F.col("file_id")))
    return zips.groupBy("folder").agg(best.alias("f")).select("folder", "f.file_id", "f.name", "f.created_time")


def utc(moment: dt.datetime) -> Column:
    """A point in time; one without a zone is UTC, wherever the driver runs."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))


def too_old(created: Column, now: dt.datetime, days: int = config.MAX_AGE_DAYS) -> Column:
    """Whether a file was made more than ``days`` before ``now``; one of unknown time never was."""
    return F.coalesce(created < utc(now) - F.make_dt_interval(F.lit(days)), F.lit(False))


def fresh_files(files: DataFrame, now: dt.datetime, days: int = config.MAX_AGE_DAYS) -> DataFrame:
    """Files not older than ``days`` before ``now``; unknown times pass."""
    return files.filter(~too_old(F.col("created_time"), now, days))


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files strictly newer than their folder's last processed time.

    ``ledger`` holds ``(folder, processed_at)`` rows and may be empty; a
    folder without a (non-NULL) mark passes every file, and so does a file
    of unknown time.
    """
    marks = ledger.groupBy("folder").agg(F.max("processed_at").alias("_mark"))
    joined = files.join(marks, "folder", "left")
    keep = F.col("_mark").isNull() | F.col("created_time").isNull() | (F.col("created_time") > F.col("_mark"))
    return joined.filter(keep).drop("_mark")


def route(name: Column, inbox: Column) -> Column:
    """Route of an arriving file name in its inbox: skip, sheet, pdf, image or reject."""
    lower = F.lower(name)
    is_image = F.lit(False)
    for suffix in config.IMAGE_SUFFIXES:
        is_image = is_image | lower.endswith(suffix)
    accepted = (F.when(inbox == "sheets", F.lit("sheet"))
                .when((inbox == "price_lists") & lower.endswith(".pdf"), F.lit("pdf"))
                .when((inbox == "images") & is_image, F.lit("image")))
    return F.when(name.contains(config.PROCESSED_MARK), F.lit("skip")).otherwise(F.coalesce(accepted, F.lit("reject")))


def route_files(names: DataFrame) -> DataFrame:
    """Route each distinct ``(name, inbox)`` pair; inbox is sheets, price_lists or images."""
    return (names.filter(F.col("name").isNotNull()).select("name", "inbox").distinct()
            .withColumn("route", route(F.col("name"), F.col("inbox"))))
