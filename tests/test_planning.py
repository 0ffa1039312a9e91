"""Sales forecasts and product margins: the laws they keep, and small cases worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bottega.functions.numbers import REPORT_MONEY, parse_decimal_comma
from bottega.operators import forecast
from bottega.operators.forecast import sales_forecast
from bottega.operators.margins import product_margins
from bottega.plans import reports
from data_paths import data_root

LINES = "sku string, DATAISO string, qta_spedita long"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecasts_beat_the_last_known_week(spark, folder):
    source = str(data_root() / folder)
    rows = reports.sales_forecast(spark, source).collect()
    lines = reports.shipped_lines(spark, source).selectExpr(
        "sku", "try_to_date(left(DATAISO, 8), 'yyyyMMdd') day", "coalesce(qta_spedita, 0) q").filter(
        "sku is not null and day is not null").collect()
    latest = max(row.day for row in lines)
    units, skus = defaultdict(int), set()
    for row in lines:
        monday = row.day - dt.timedelta(days=row.day.weekday())
        units[row.sku, monday] += row.q
        if monday + dt.timedelta(days=6) <= latest:
            skus.add(row.sku)
    past = sorted({row.week_start for row in rows if row.units is not None})
    assert len(past) == 4 and past[-1] + dt.timedelta(days=6) <= latest < past[-1] + dt.timedelta(days=13)
    assert {row.sku for row in rows} == skus and len(rows) == 8 * len(skus)
    assert all(row.forecast >= 0 for row in rows)
    known = [row for row in rows if row.units is not None]
    assert all(row.units == units[row.sku, row.week_start] for row in known)
    before = past[0] - dt.timedelta(days=7)
    assert sum((row.units - row.forecast) ** 2 for row in known) <= sum(
        (row.units - units[row.sku, before]) ** 2 for row in known)


def test_later_quantities_change_no_earlier_forecast(spark):
    days = [dt.date(2025, 1, 5) + dt.timedelta(days=n) for n in range(0, 210, 3)]
    rows = [(sku, day.strftime("%Y%m%d120000"), (n * step) % 7) for sku, step in (("a", 3), ("b", 5))
            for n, day in enumerate(days)]
    sold = spark.createDataFrame(rows, LINES)
    plain = {(row.sku, row.week_start): row for row in sales_forecast(sold).collect()}
    first = min(week for _, week in plain).strftime("%Y%m%d")
    raised = sold.withColumn("qta_spedita", F.expr(f"if(DATAISO >= '{first}', 1000, qta_spedita)"))
    for row in sales_forecast(raised).collect():
        same = row.forecast == plain[row.sku, row.week_start].forecast
        assert same == (row.units is not None)


def test_a_product_sold_for_the_first_time_and_no_sales_at_all(spark):
    sold = spark.createDataFrame([("new", "20250608", 5), ("new", "2025", 9), (None, "20250608", 9),
                                  ("late", "20250610", 1)], LINES)  # 8 June is a Sunday
    rows = sales_forecast(sold).orderBy("week_start").collect()
    assert [(row.sku, row.units, row.forecast) for row in rows] == [
        ("new", 0, 0), ("new", 0, 0), ("new", 0, 0), ("new", 5, 0), *[("new", None, 5)] * 4]
    assert sales_forecast(sold.limit(0)).collect() == []


def test_margins_worked_by_hand(spark):
    lines = spark.createDataFrame(
        [("a", 1, 2, "10,50"), ("a", 1, 1, "5"), ("a", 2, 1, "n.d."), ("a", 3, 1, "1"), ("b", 1, None, "2"),
         (None, 1, 1, "3"), ("a", None, 4, "4")], "sku string, ORDINE long, qta_spedita long, PREZZO_TOTALE string")
    headers = spark.createDataFrame([(1, " it "), (1, "IT"), (2, "ES"), (3, "DE"), (3, None), (None, "FR")],
                                    "ORDINE long, NAZIONE_DES string")
    catalog = spark.createDataFrame([("a", "2,5"), ("b", None)], "sku string, costo string")
    fees = spark.createDataFrame([(" a ", 3.0, 0.0, 0.0, 0.0), ("a", 4.0, 0.0, 0.0, 1.0), ("b", 1.0, 1.0, 1.0, 1.0)], [
        "SKU", "Trasporto IT", "Trasporto DE", "Trasporto FR", "Trasporto SP"])
    found = {(row.sku, row.market): tuple(row)[2:] for row in product_margins(lines, headers, catalog, fees).collect()}
    assert found == {("a", "IT"): (3, 15.5, 7.5, 12.0, -4.0), ("a", "SP"): (1, None, 2.5, 1.0, None),
                     ("a", None): (5, 5.0, 12.5, None, None), ("b", "IT"): (0, 2.0, None, 0.0, None),
                     (None, "IT"): (1, 3.0, None, None, None)}


def test_units_and_revenue_add_up_to_those_of_the_shipped_lines(spark):
    source = str(data_root() / "odd")
    sold = reports.product_margins(spark, source)
    assert sold.count() == sold.select("sku", "market").distinct().count()
    units, revenue = reports.shipped_lines(spark, source).agg(
        F.sum("qta_spedita"), F.sum(parse_decimal_comma(F.col("PREZZO_TOTALE"), REPORT_MONEY))).first()
    found = sold.agg(F.sum("units"), F.sum("revenue")).first()
    assert found[0] == units and found[1] == pytest.approx(float(revenue))


def test_rates_are_tried_on_sums_that_equal_the_week_by_week_forecasts(spark):
    last, weeks, fading = dt.date(2025, 3, 3), 2, (1.0, 0.8, 0.0)
    sold = {"a": {0: 5, 3: 2, 9: 7}, "b": {1: 4, 2: -6}, "c": {12: 3, 4: 1}}
    sales = spark.createDataFrame([(sku, last - dt.timedelta(weeks=ago), units) for sku, by_week in sold.items()
                                   for ago, units in by_week.items()], "sku string, week date, units long")
    expected = []
    for rate in fading:
        expected.append([])
        for back in range(0, (forecast.TRIALS + 1) * weeks, weeks):
            error = 0.0
            for by_week in sold.values():
                series = [by_week.get(ago, 0) for ago in range(max(by_week), -1, -1)]
                known, total, weight = series[:max(0, len(series) - back - weeks)], 0.0, 0.0
                for units in known:
                    total, weight = total * rate + units, weight * rate + 1
                mean = max(0.0, total / weight) if known else 0.0
                error += sum((units - mean) ** 2 for units in series[::-1][back:back + weeks])
            expected[-1].append(error)
    for found, wanted in zip(forecast._trial_errors(sales, last, weeks, fading), expected, strict=True):
        assert found == pytest.approx(wanted)
