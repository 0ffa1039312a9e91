"""Snapshot ingest jobs: pick, gate, clean, upsert and backfill the export tables."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.numbers import compact_date as compact_date_fn
from bottega.functions.numbers import parse_decimal_comma as parse_money
from bottega.operators import cleaning as CL
from bottega.operators.common import all_present
from bottega.operators.history import row_versions
from bottega.operators.merge import missing_rows, upsert
from bottega.plans.loads import layout, load_archives
from bottega.plans.warehouse import ARCHIVED, RAW_TABLES, Warehouse
from bottega.sources import files as FS
from bottega.sources import tables
from bottega.sources.live import LiveTables

log = logging.getLogger(__name__)

# Time a weekly run is evaluated at when none is given (UTC).
DEFAULT_NOW = dt.datetime(2025, 12, 31, 0, 0, 0)

SNAPSHOT_TABLES = [config.ORDER_LINES, config.ORDER_HEADERS, config.MOVEMENTS, config.ATTRIBUTES, config.ARTICLES]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "snapshot_files")


def list_snapshots(spark: SparkSession, data_dir: str, folder: str = config.WEEKLY_FOLDER,
                   name: str | None = None) -> DataFrame:
    """Every file of a folder (optionally one exact name), however many."""
    return FS.list_snapshots(_files(spark, data_dir), folder, name).select(
        "file_id", "name", "mime_type", "created_time", "size_bytes")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder, the zip file with the greatest lower-cased name (ties: greatest file id), as the weekly job picks it."""
    return FS.latest_snapshot(_files(spark, data_dir))


def fresh_files(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                days: int = config.MAX_AGE_DAYS) -> DataFrame:
    """Files created at most ``days`` days before ``now``, or of unknown time."""
    return FS.fresh_files(_files(spark, data_dir), now, days).select("file_id", "folder", "name", "created_time")


def default_ledger(spark: SparkSession) -> DataFrame:
    """Progress marks of a run that has loaded the weekly folder up to 1 December 2025."""
    return spark.createDataFrame(
        [(config.WEEKLY_FOLDER, dt.datetime(2025, 12, 1)), (config.HISTORY_FOLDER, None)],
        "folder string, processed_at timestamp")


def unprocessed_files(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Files newer than the last processed time recorded for their folder (no mark: every file)."""
    ledger = default_ledger(spark) if ledger is None else ledger
    return FS.unprocessed_files(_files(spark, data_dir), ledger).select("file_id", "folder", "name", "created_time")


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which snapshot tables each archive holds, with row counts and export time."""
    out = None
    for table in ARCHIVED:
        part = tables.read_table(spark, data_dir, RAW_TABLES[table]).groupBy("archive").agg(
            F.count(F.lit(1)).alias("rows"), F.max("exported_at").alias("exported_at")
        ).select("archive", F.lit(table).alias("table_name"), "rows", "exported_at")
        out = part if out is None else out.unionByName(part)
    return out


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving file names of each inbox routed to sheet, pdf, image, skip (already processed) or reject."""
    sheets = tables.read_table(spark, data_dir, "item_sheets")
    names = (sheets.select(F.col("file_name").alias("name"), F.lit("sheets").alias("inbox"))
             .unionByName(tables.read_table(spark, data_dir, "model_replies").select(
                 F.col("source_file").alias("name"), F.lit("price_lists").alias("inbox")))
             .unionByName(tables.read_table(spark, data_dir, "ocr_pages").select(
                 F.col("image_id").alias("name"), F.lit("images").alias("inbox"))))
    return FS.route_files(names)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with every string stripped of Unicode white space at both ends, as every load does first."""
    return CL.trim_strings(tables.read_table(spark, data_dir, "order_rows"))


def normalize_movement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows trimmed, with inner SKU spaces removed and codes as text."""
    return CL.clean_movements(tables.read_table(spark, data_dir, "movement_rows"))


def dedupe_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement code and type lookups cleaned to one row per code (lowest row number)."""
    return CL.dedupe_lookups(tables.read_table(spark, data_dir, "movement_codes"),
                             tables.read_table(spark, data_dir, "movement_types"))


def enrich_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows with code description, classification and type description."""
    rows = CL.clean_movements(tables.read_table(spark, data_dir, "movement_rows"))
    out = CL.enrich_movements(rows, tables.read_table(spark, data_dir, "movement_codes"),
                              tables.read_table(spark, data_dir, "movement_types"))
    return out.select("archive", "ID", "SKU", "MOVIMENTO", "TIPO", "DESCRIZIONE_MOVIMENTO", "CLASSIFICAZIONE",
                      "DESCRIZIONE_TIPO")


def unmatched_movement_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement codes and types without a lookup row, with how many movements carry them."""
    rows = CL.clean_movements(tables.read_table(spark, data_dir, "movement_rows"))
    return CL.unmatched_movement_codes(rows, tables.read_table(spark, data_dir, "movement_codes"),
                                       tables.read_table(spark, data_dir, "movement_types"))


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line unit and total prices parsed from comma-decimal text (anything else is NULL)."""
    rows = tables.read_table(spark, data_dir, "order_rows")
    return rows.select("ORDINE", "NUMERO_RIGA", "archive", parse_money(F.col("PREZZO_UNITARIO")).alias("unit"),
                       parse_money(F.col("PREZZO_TOTALE")).alias("total"))


def compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping day, year and month of each order line from its compact DATAISO text."""
    rows = tables.read_table(spark, data_dir, "order_rows")
    day, year, month = compact_date_fn(F.col("DATAISO"))
    return rows.select("ORDINE", "NUMERO_RIGA", "archive", day.alias("day"), year.alias("year"), month.alias("month"))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order line over all exports, as the weekly load overwrites old values."""
    return row_versions(trim_strings(spark, data_dir), config.TABLE_KEYS[config.ORDER_LINES])


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line table after upserting every weekly archive in name order, from empty."""
    return Warehouse(spark, data_dir).load(config.ORDER_LINES)


def load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-header table after upserting every weekly archive in name order, from empty."""
    return Warehouse(spark, data_dir).load(config.ORDER_HEADERS)


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-movement table after cleaning, enriching and upserting every weekly archive in order."""
    return Warehouse(spark, data_dir).load(config.MOVEMENTS)


def load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute table loaded from its one snapshot (a repeated id fails the load)."""
    return Warehouse(spark, data_dir).attributes().select("id", "sku", "additional_attributes")


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article table loaded from its one snapshot with trimmed strings (a repeated id fails the load)."""
    return Warehouse(spark, data_dir).articles()


def backfill_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order lines plus history lines whose key the live table lacks."""
    return Warehouse(spark, data_dir).backfilled(config.ORDER_LINES)


def backfill_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order headers plus history headers whose order number the live table lacks."""
    return Warehouse(spark, data_dir).backfilled(config.ORDER_HEADERS)


def backfill_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live movements plus history movements whose six-part key the live table lacks."""
    return Warehouse(spark, data_dir).backfilled(config.MOVEMENTS)


def history_backfill(spark: SparkSession, data_dir: str, live: str | None = None) -> DataFrame:
    """Reload the history zone, insert missing history rows into live, one status row per table.

    ``live`` names the folder of live tables to complete; a table that it lacks is first loaded from the weekly
    archives.  Only missing rows are written.  A rerun inserts nothing new: a history row without a full key, which
    can't be looked up in the live table, is compared with the history rows that the last backfill took.
    """
    wh = Warehouse(spark, data_dir)
    kept = LiveTables(spark, live or f"{wh.root}/kept")

    def backfill(table: str) -> tuple:
        keys = config.TABLE_KEYS[table]
        target, taken = kept.read(table), kept.state(table).get("history")
        if target is None:
            kept.replace(table, wh.load(table), layout(table))
            target = kept.read(table)
        zone = f"history/{table}/{uuid.uuid4().hex}"
        kept.replace(zone, wh.history(table))
        history = kept.read(zone)
        fresh = history
        if taken is not None:
            earlier = kept.read(taken).filter(~all_present(keys)).select(*history.columns)
            fresh = history.filter(all_present(keys)).unionByName(history.filter(~all_present(keys)).exceptAll(earlier))
        before = kept.rows(table)
        kept.append(table, missing_rows(target, fresh, keys), layout(table), history=zone)
        return table, kept.rows(zone), kept.rows(table) - before, kept.rows(table)

    # The three tables are independent; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(ARCHIVED)) as pool:
        rows = list(pool.map(backfill, ARCHIVED))
    return spark.createDataFrame(rows, "table_name string, history_rows bigint, inserted bigint, live_rows bigint")


def incremental_load(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                     marker: dt.datetime | None = None, live: str | None = None) -> DataFrame:
    """Weekly job: newest export, age and marker gate, clean and upsert five tables, status per table.

    The chosen archive is applied to each target on its own; one table's
    failure (a repeated key, say) is reported as its status and does not
    stop the others.  ``live`` names the folder of the targets; each one
    remembers the export that it took last, together with its rows, so a
    rerun skips the tables already loaded and retries those that failed.
    """
    files = FS.list_snapshots(_files(spark, data_dir), config.WEEKLY_FOLDER)
    made = F.col("created_time")
    seen = F.lit(False) if marker is None else F.coalesce(made <= FS.utc(marker), F.lit(False))
    chosen = FS.latest_snapshot(files).select(
        "name", F.unix_micros(made).alias("made"), FS.too_old(made, now).alias("too_old"), seen.alias("seen")).first()
    archive = chosen and chosen["name"]
    wh = Warehouse(spark, data_dir)
    kept = LiveTables(spark, live or f"{wh.root}/kept")

    def taken(table: str) -> bool:
        """Whether the target already holds this export or a later one."""
        last = kept.state(table)
        if last.get("made") is None or chosen["made"] is None:
            return last.get("archive") == archive
        return chosen["made"] <= last["made"]

    def apply(table: str) -> tuple:
        rows_read = 0
        try:
            if chosen is None or chosen["too_old"] or chosen["seen"] or taken(table):
                return table, archive, 0, "skipped"
            if table in ARCHIVED:
                runs = load_archives(kept, table, wh.weekly(table), [archive], made=chosen["made"])
                return next((table, archive, run["rows_read"], run["status"]) for run in runs if run["archive"] == archive)
            rows_read = wh.weekly(table).count()
            target, rows = kept.read(table), wh.checked_snapshot(table)
            rows = rows if target is None else upsert(target, rows, config.TABLE_KEYS[table])
            kept.replace(table, rows, archive=archive, made=chosen["made"])
        except Exception:
            log.exception("loading %s from %s failed", table, archive)
            return table, archive, rows_read, "error"
        return table, archive, rows_read, "loaded"

    # The five targets are independent; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(SNAPSHOT_TABLES)) as pool:
        status = list(pool.map(apply, SNAPSHOT_TABLES))
    return spark.createDataFrame(status, "table_name string, archive string, rows_read bigint, status string")
