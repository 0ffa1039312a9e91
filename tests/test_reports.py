"""Report measures on hand-built rows, and monthly totals against daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bottega.operators import reports as R
from bottega.plans import ingest
from bottega.plans import reports as jobs
from bottega.sources import sinks
from data_paths import data_root

LINES = "ORDINE long, NUMERO_RIGA long, sku string, qta_spedita long, DATAISO string, DATA_SPEDIZIONE string, " \
        "PREZZO_UNITARIO string, PREZZO_TOTALE string"
CATALOG = "sku string, fornitore string, costo string, iva string, name string"
HEADERS = "ORDINE long, newnew string, NAZIONE_DES string"


def test_daily_measures_worked_case(spark):
    lines = spark.createDataFrame([
        (1, 1, "S", 2, "20250301120000", "250301", "5,00", "10,00"),
        (1, 2, "S", 1, "20250301130000", "250301", "0", "0"),
        (1, 3, "S", 1, "20250301140000", "250301", "x", "x"),
        (1, 4, "S", 5, "20250301140000", "000000", "1,00", "5,00"),
    ], LINES)
    catalog = spark.createDataFrame([("S", "Forn", "3,5", "22", '"Gioco"')], CATALOG)
    headers = spark.createDataFrame([(1, "PayPal", "IT")], HEADERS)
    daily = R.supplier_output(R.supplier_sales_daily(R.shipped_lines(lines), catalog, headers), R.SUPPLIER_KEYS)
    rows = daily.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.prezzo_totale, r.tot_qta_spedita, r.prezzo_unitario, r.qta_gratuita) == (10.0, 4, 2.5, 1)
    assert (r.nome, r.costo, r.pagamento_def, r.nazione_des) == ("Gioco", 3.5, "PayPal", "IT")


def test_zero_quantity_gives_null_unit_price(spark):
    lines = spark.createDataFrame([(1, 1, "S", 0, "20250301", "250301", "1,00", "0,00")], LINES)
    catalog = spark.createDataFrame([], CATALOG)
    headers = spark.createDataFrame([], HEADERS)
    r = R.supplier_sales_daily(lines, catalog, headers).first()
    assert r.prezzo_unitario is None and r.fornitore is None


def test_repeated_catalog_sku_multiplies_lines(spark):
    lines = spark.createDataFrame([(1, 1, "S", 2, "20250301", "250301", "1,00", "2,00"),
                                   (None, 2, None, 1, "20250301", "250301", "1,00", "1,00")], LINES)
    catalog = spark.createDataFrame([("S", "F", None, None, "n"), ("S", "F", None, None, "n")], CATALOG)
    headers = spark.createDataFrame([(None, "x", "y")], HEADERS)
    got = {r.sku: (r.tot_qta_spedita, float(r.prezzo_totale), r.pagamento_def)
           for r in R.supplier_sales_daily(lines, catalog, headers).collect()}
    assert got == {"S": (4, 4.0, None), None: (1, 1.0, None)}


def test_monthly_totals_equal_daily_totals(spark):
    data_dir = str(data_root() / "sf0.01")
    daily = jobs.supplier_report_daily(spark, data_dir)
    monthly = jobs.supplier_report_monthly(spark, data_dir)
    d = daily.agg(F.sum("prezzo_totale"), F.sum("tot_qta_spedita"), F.sum("qta_gratuita")).first()
    m = monthly.agg(F.sum("prezzo_totale"), F.sum("tot_qta_spedita"), F.sum("qta_gratuita")).first()
    assert abs(d[0] - m[0]) < 1e-6 and d[1] == m[1] and d[2] == m[2]


def test_monthly_report_is_ordered_newest_first(spark):
    rows = jobs.supplier_report_monthly(spark, str(data_root() / "sf0.01")).select(
        "anno_spedizione", "mese_spedizione", "fornitore").collect()

    def key(r):
        return tuple((v is None, v) for v in r)
    keys = [key(r) for r in rows]
    desc = [tuple((n, v) for n, v in k) for k in keys]
    for a, b in zip(desc, desc[1:]):
        for (an, av), (bn, bv) in zip(a, b):
            if an != bn:
                assert not an and bn
                break
            if av != bv:
                assert av > bv
                break


def test_stock_monthly_equals_daily(spark):
    data_dir = str(data_root() / "sf0.01")
    d = jobs.stock_report_daily(spark, data_dir).agg(F.sum("tot_qta")).first()[0]
    m = jobs.stock_report_monthly(spark, data_dir).agg(F.sum("tot_qta")).first()[0]
    assert d == m


def test_report_order_positions(spark):
    data_dir = str(data_root() / "sf0.01")
    ranked = jobs.report_order(spark, data_dir).collect()
    monthly = jobs.supplier_report_monthly(spark, data_dir).collect()
    assert sorted(r.pos for r in ranked) == list(range(1, len(monthly) + 1))

    def key(r):
        return tuple((v is None, v) for v in (r.anno_spedizione, r.mese_spedizione, r.fornitore))
    ordered = [key(r) for r in sorted(ranked, key=lambda r: r.pos)]
    for a, b in zip(ordered, ordered[1:]):
        for (an, av), (bn, bv) in zip(a, b):
            if (an, av) != (bn, bv):
                assert (not an and bn) or (an == bn and av > bv)
                break
    def rows(rs):
        return sorted((r.anno_spedizione or "", r.mese_spedizione or "", r.fornitore or "", r.sku or "") for r in rs)
    assert rows(ranked) == rows(monthly)


def test_reading_order_counts_equal_rows_and_copies_no_table(spark, tmp_path, monkeypatch):
    from bottega.plans import warehouse

    source = str(tmp_path)
    when = dt.datetime(2025, 3, 9)
    history, weekly = "storico_2023_2025.zip", "export_20250309.zip"
    spark.createDataFrame([
        (history, when, 1, 1, "S", 1, "20250301", "250301", "1,00", "1,00"),
        (history, when, 2, 1, "S", 1, "20250302", "250302", "1,00", "1,00"),
        (weekly, when, 2, 1, "S", 4, "20250303", "250303", "1,00", "4,00"),
        (weekly, when, 3, 1, "T", 1, "20250401", "250401", "1,00", "1,00"),
        (weekly, when, None, 1, None, 1, "20250402", "250402", "1,00", "1,00"),
        (weekly, when, 4, 1, "T", 1, "20250501", "000000", "1,00", "1,00"),
    ], f"archive string, exported_at timestamp, {LINES}").write.parquet(f"{source}/order_rows.parquet")
    spark.createDataFrame([(weekly, when, 1, "PayPal", "IT"), (weekly, when, 2, "Bonifico", "IT")],
                          f"archive string, exported_at timestamp, {HEADERS}").write.parquet(f"{source}/order_head_rows.parquet")
    spark.createDataFrame([(1, "S", "fornitore=F"), (2, "T", "fornitore=G")],
                          "id long, sku string, additional_attributes string").write.parquet(f"{source}/attribute_rows.parquet")
    texts = ["name", "description", "short_description", "base_image", "small_image", "thumbnail_image", "additional_images",
             "product_type", "categories", "color", "size", "price", "special_price", "qty", "parent"]
    spark.createDataFrame([(1, "S", *[None] * len(texts))], "id long, sku string, " + ", ".join(f"{c} string" for c in texts)
                          ).write.parquet(f"{source}/article_rows.parquet")
    written, write = [], warehouse.overwrite_table
    monkeypatch.setattr(warehouse, "overwrite_table", lambda df, path: written.append(path) or write(df, path))
    ranked = sorted(map(tuple, jobs.report_order(spark, source).collect()))
    assert ranked == [(1, "2025", "04", "G", "T"), (2, "2025", "04", None, None),
                      (3, "2025", "03", "F", "S"), (4, "2025", "03", "F", "S")]
    # Merged lines and headers, raw catalog rows and monthly amounts are each used once or not at all.
    assert sorted(path.rsplit("/", 1)[1] for path in written) == ["dbo_ordini_righe", "dbo_ordini_testate_pag", "order_catalog"]


def test_report_money_keeps_every_digit(spark):
    from pyspark.sql import functions as F

    from bottega.functions.numbers import REPORT_MONEY, parse_decimal_comma

    texts = spark.createDataFrame([("0,00004",), ("3,12345",), ("123456789012345,5",)], "v string")
    found = [row[0] for row in texts.select(parse_decimal_comma(F.col("v"), REPORT_MONEY)).collect()]
    assert [f"{value:.5f}" for value in found] == ["0.00004", "3.12345", "123456789012345.50000"]


def test_reports_over_kept_tables_publish_beside_earlier_copies(spark, tmp_path):
    source, live, published = str(data_root() / "odd"), str(tmp_path / "live"), str(tmp_path / "published")
    ingest.history_backfill(spark, source, live=live)
    for day in (30, 31):
        kept = jobs.stock_report_monthly(spark, source, dt.date(2025, 12, day), live, published)
    built = jobs.stock_report_monthly(spark, source)
    assert sorted(map(str, kept.collect())) == sorted(map(str, built.collect())) != []
    days = {row.report_date.day for row in sinks.published_copies(spark, published).collect()}
    assert days == {30, 31}


def test_one_catalog_row_per_sku_stops_totals_from_multiplying(spark):
    source = str(data_root() / "odd")
    single = jobs.stock_report_daily(spark, source, one_row_per_sku=True)
    total = ingest.backfill_movements(spark, source).agg(F.sum("QTA")).first()[0]
    assert single.agg(F.sum("tot_qta")).first()[0] == total


def test_empty_report_replaces_the_copy_of_its_day(spark, caplog):
    from bottega.sources import tables

    root, day = tables.new_run_folder(spark, "empty-report"), dt.date(2025, 12, 31)
    full = spark.createDataFrame([("a", 1)], "fornitore string, n int")
    assert sinks.publish_dated(full, root, "supplier", day).count() == 1
    assert sinks.publish_dated(full, root, "supplier", dt.date(2025, 12, 30)).count() == 1
    with caplog.at_level("WARNING"):
        assert sinks.publish_dated(full.limit(0), root, "supplier", day).collect() == []
    assert "is empty" in caplog.text
    copies = sinks.published_copies(spark, root).collect()
    assert [row.report_date for row in copies] == [dt.date(2025, 12, 30)]


def test_twelve_publication_days_leave_ten_copies_and_four_of_the_catalog(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(2)
    for day in range(1, 13):
        for report in ("supplier", "catalog"):
            sinks.publish_dated(rows, root, report, dt.date(2025, 12, day))
        sinks.prune_copies(spark, root, {"supplier": 10, "catalog": 4})
    days = sorted((row.report, row.report_date.day) for row in sinks.published_copies(spark, root).collect())
    assert days == [("catalog", day) for day in range(9, 13)] + [("supplier", day) for day in range(3, 13)]


def test_surviving_copies_do_not_depend_on_the_time_zone(spark):
    source, zone = str(data_root() / "odd"), spark.conf.get("spark.sql.session.timeZone")
    kept = sorted(map(tuple, jobs.retained_reports(spark, source).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert sorted(map(tuple, jobs.retained_reports(spark, source).collect())) == kept != []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_supplier_rows_move_once_per_join_and_grouping(spark):
    lines = spark.createDataFrame([
        (1, 1, "S", 2, "20250301", "250301", "1,00", "2,00"), (1, 2, "S", 3, "20250302", "250302", "0", "0"),
        (2, 1, None, 1, "20250301", "250301", "1,00", "1,00"), (2, 2, None, 4, "20250399", "250301", "1,00", "4,00"),
        (2, 3, None, 5, "20250398", "250301", "1,00", "5,00")], LINES)
    catalog = spark.createDataFrame([("S", "F", None, None, "n"), ("S", "F", None, None, "n")], CATALOG)
    headers = spark.createDataFrame([(1, "x", "IT")], HEADERS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = R.supplier_sales(lines, catalog, headers)
        # Lines and headers by order, groups by day, then groups and catalog by SKU.
        assert sales._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 5
        months = {row.sku: row for row in sales.collect()}
        days = {(row.sku, row.data_spedizione): row.tot_qta_spedita for row in R.supplier_days(sales).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {sku: row.tot_qta_spedita for sku, row in months.items()} == {"S": 10, None: 10}
    assert days == {("S", dt.date(2025, 3, 1)): 4, ("S", dt.date(2025, 3, 2)): 6, (None, dt.date(2025, 3, 1)): 1, (None, None): 9}


def test_a_publication_is_written_without_dealing_its_rows_anew(spark, tmp_path, monkeypatch):
    hints = []
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda self, *args: hints.append(args) or hint(self, *args))
    copy = sinks.publish_dated(spark.range(3), str(tmp_path), "supplier", dt.date(2025, 12, 31))
    assert copy.count() == 3 and not hints
