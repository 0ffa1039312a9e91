"""The weekly load: one failing table is reported and does not stop the others; the age gate skips old exports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from bottega import config
from bottega.plans import ingest
from bottega.plans.warehouse import Warehouse
from bottega.sources.live import LiveTables
from data_paths import data_root

TABLES = ["snapshot_files", "order_rows", "order_head_rows", "movement_rows", "movement_codes", "movement_types",
          "attribute_rows", "article_rows"]


@pytest.fixture(scope="module")
def folder_with_repeated_attribute(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("weekly")
    src = data_root() / "sf0.001"
    for name in TABLES:
        df = spark.read.parquet(str(src / f"{name}.parquet"))
        if name == "attribute_rows":
            # A second row for an existing id, made up for the test: the attribute load must fail on it.
            df = df.unionByName(df.limit(1))
        df.write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_failed_table_is_reported_and_others_load(spark, folder_with_repeated_attribute):
    rows = {r.table_name: r for r in ingest.incremental_load(spark, folder_with_repeated_attribute).collect()}
    assert rows["dbo_m2_additional_attributes"].status == "error"
    assert {rows[t].status for t in ["dbo_ordini_righe", "dbo_ordini_testate_pag", "dbo_movimenti",
                                     "dbo_m2_articoli"]} == {"loaded"}
    assert rows["dbo_ordini_righe"].rows_read > 0


def test_old_export_is_skipped(spark, folder_with_repeated_attribute):
    later = dt.datetime(2026, 3, 1)
    rows = ingest.incremental_load(spark, folder_with_repeated_attribute, now=later).collect()
    assert {r.status for r in rows} == {"skipped"} and {r.rows_read for r in rows} == {0}


def test_marker_at_or_after_the_export_skips(spark, folder_with_repeated_attribute):
    rows = ingest.incremental_load(spark, folder_with_repeated_attribute, marker=dt.datetime(2025, 12, 30)).collect()
    assert {r.status for r in rows} == {"skipped"}


def test_age_gate_reads_times_without_a_zone_as_utc(spark, monkeypatch):
    import datetime as dt
    import time

    from bottega.sources.files import fresh_files

    now, day = dt.datetime(2025, 12, 31, 12), dt.timedelta(days=1)
    made = spark.sql("select timestamp'2025-12-30 11:30:00+00:00' created_time, 'old' name "
                     "union all select timestamp'2025-12-30 12:30:00+00:00', 'fresh' union all select null, 'unknown'")
    for zone in ("UTC", "Europe/Rome"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert {row.name for row in fresh_files(made, now, day.days).select("name").collect()} == {"fresh", "unknown"}
    monkeypatch.undo()
    time.tzset()


def test_second_load_into_the_same_tables_takes_only_what_failed(spark, folder_with_repeated_attribute, tmp_path):
    live = str(tmp_path / "live")
    ingest.incremental_load(spark, folder_with_repeated_attribute, live=live)
    lines = LiveTables(spark, live).read("dbo_ordini_righe").count()
    again = {r.table_name: r.status for r in
             ingest.incremental_load(spark, folder_with_repeated_attribute, live=live).collect()}
    assert again.pop("dbo_m2_additional_attributes") == "error" and set(again.values()) == {"skipped"}
    repaired = {r.table_name: r.status for r in
                ingest.incremental_load(spark, str(data_root() / "sf0.001"), live=live).collect()}
    assert repaired.pop("dbo_m2_additional_attributes") == "loaded" and set(repaired.values()) == {"skipped"}
    assert LiveTables(spark, live).read("dbo_ordini_righe").count() == lines > 0


def test_second_backfill_inserts_nothing(spark, tmp_path):
    source, live = str(data_root() / "odd"), str(tmp_path / "live")
    first = {r.table_name: r for r in ingest.history_backfill(spark, source, live=live).collect()}
    again = {r.table_name: r for r in ingest.history_backfill(spark, source, live=live).collect()}
    assert all(row.inserted > 0 for row in first.values())
    assert {name: (0, row.live_rows) for name, row in first.items()} == {
        name: (row.inserted, row.live_rows) for name, row in again.items()}


def test_stopped_change_leaves_a_live_table_as_it_was(spark, tmp_path):
    tables = LiveTables(spark, str(tmp_path))
    assert tables.read("t") is None and tables.state("t") == {}
    tables.replace("t", spark.range(3), archive="a")
    with pytest.raises(Exception, match="stop"):
        tables.append("t", spark.range(2).selectExpr("raise_error('stop') id"), archive="b")
    assert tables.read("t").count() == 3 and tables.state("t") == {"archive": "a"}
    tables.append("t", spark.range(2))
    tables.replace("t", tables.read("t").filter("id > 0"))
    assert sorted(row.id for row in tables.read("t").collect()) == [1, 1, 2] and tables.state("t") == {"archive": "a"}


def _one_by_one(spark, source, table):
    """The account of merging a table's archives one at a time, kept in plain Python."""
    keys = config.TABLE_KEYS[table]
    by_archive = {}
    for row in Warehouse(spark, source).weekly(table).drop("exported_at").collect():
        by_archive.setdefault(row.archive, []).append(tuple(row[key] for key in keys))
    held, total, accounts = set(), 0, {}
    for archive in sorted(by_archive, key=lambda name: (name.lower(), name)):
        found = [key for key in by_archive[archive] if None not in key]
        if any(n > 1 and key in held for key, n in Counter(found).items()):
            accounts[archive] = (len(by_archive[archive]), 0, 0, total, "error")
            continue
        updated = sum(key in held for key in found)
        total += len(by_archive[archive]) - updated
        accounts[archive] = (len(by_archive[archive]), len(by_archive[archive]) - updated, updated, total, "loaded")
        held.update(found)
    return accounts
