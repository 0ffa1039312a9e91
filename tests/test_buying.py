"""Stockouts, products bought together, price-list changes and remembered translations, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bottega import config
from bottega.operators import baskets, price_lists
from bottega.operators import reports as R
from bottega.operators.translations import translation_memory
from bottega.plans import reports as jobs
from bottega.plans.shipping import classified_items
from bottega.sources import tables
from data_paths import data_root

MOVES, SALES = "SKU string, MAGAZZINO string, DATA_MOVIMENTO string, QTA long", "sku string, DATAISO string, qta_spedita long"


def _stockouts(spark, moves, sales, as_of=None, window=10):
    found = R.stockouts(spark.createDataFrame(moves, MOVES), spark.createDataFrame(sales, SALES), as_of, window)
    return sorted((r.sku, r.first_day.day, r.last_day and r.last_day.day, r.days, r.lost_units) for r in found.collect())


def test_stockouts_worked_case(spark):
    moves = [("A", "M", "20250301", 5), ("A", "M", "20250304", -5), ("A", "M", "20250308", 3), ("A", "M", "20250309", -4),
             ("B", "M", "no day", 2), ("B", "M", "20250302", -1), ("C", "M", "no day", -9), ("D", "M", "20250310", 1),
             ("E", "M", "20250309", None), (None, "M", "20250301", -1)]
    sales = [("A", "20250303120000", 5), ("A", "20250304", 7), ("A", "20250220", 100), ("A", "no day", 50), ("B", "20250301", 1)]
    assert _stockouts(spark, moves, sales) == [
        ("A", 4, 7, 4, 2.0), ("A", 9, None, 2, 12 * 2 / 10), ("E", 9, None, 2, 0.0)]
    assert _stockouts(spark, moves, sales, dt.date(2025, 3, 5)) == [("A", 4, None, 2, 1.0)]


def test_moving_stock_between_sites_within_a_day_changes_no_stockout(spark):
    moves = [("A", "M", "20250301", 2), ("A", "M", "20250305", -2), ("A", "M", "20250307", 1)]
    moved = [("A", "M", "20250302", -2), ("A", "N", "20250302", 2)]
    assert _stockouts(spark, moves + moved, []) == _stockouts(spark, moves, []) == [("A", 5, 6, 2, 0.0)]
    assert _stockouts(spark, [], []) == []


def test_products_bought_together(spark, monkeypatch):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, "Z"), (2, "a"), (2, "b"), (3, "a"), (None, "b"), (4, None), (5, "e")]
    bought = baskets.baskets(spark.createDataFrame(rows, "ORDINE long, sku string"))
    expected = [("Z", "a", 1, 3, 1, 4 / 3), ("Z", "b", 1, 2, 1, 2.0), ("a", "b", 3, 2, 2, 4 / 3)]
    assert sorted(map(tuple, baskets.bought_together(bought).collect())) == expected
    monkeypatch.setattr(baskets, "PRODUCTS_AT_ONCE", 2)
    assert sorted(map(tuple, baskets.bought_together(bought).collect())) == expected
    assert baskets.bought_together(bought.limit(0)).collect() == []


def test_every_pair_of_a_large_order_is_counted_once(spark):
    order = spark.range(700).select(F.lit(1).alias("ORDINE"), F.col("id").cast("string").alias("sku"))
    pairs = baskets.pair_counts(baskets.baskets(order.unionByName(order)))
    assert tuple(pairs.agg(F.count("*"), F.count_distinct("sku_a", "sku_b"), F.max("orders_both")).first()) == (
        700 * 699 // 2, 700 * 699 // 2, 1)


def test_a_later_price_list_leaves_earlier_changes_alone(spark):
    source = str(data_root() / "odd")
    replies = tables.read_table(spark, source, "model_replies")
    sales = spark.createDataFrame([], "sku string, market string, units long")

    def impact(known):
        found = price_lists.price_list_impact(
            classified_items(spark, source), price_lists.bands_in_force(known), price_lists.price_lists(known), sales)
        return {(r.source_file, r.sku, r.market): (r.fee_before, r.fee_after) for r in found.collect()}

    last = replies.agg(F.max(F.struct(F.when(F.col("task") == "rate_rows", F.col("received_at")), "source_file"))).first()[0][1]
    early, late = impact(replies.filter(~F.col("source_file").eqNullSafe(F.lit(last)))), impact(replies)
    assert early and early == {key: value for key, value in late.items() if key[0] != last}
    assert impact(replies.limit(0)) == {}


def test_translation_memory_worked_case(spark):
    """The texts are made up for this test."""
    logical = spark.createDataFrame([
        ("i", 0, "**Gioco**  Bello"), ("j", 0, " gioco bello"), ("k", 0, "GIOCO BELLO"), ("i", 1, "3 cm"), ("i", 2, "** **"),
        ("j", 1, "Palla")], "image_id string, id int, testo string")
    corrected = spark.createDataFrame([
        ("i", "en", 0, "Nice game"), ("j", "en", 0, "Fun game"), ("k", "en", 0, "Other"), ("i", "en", 1, "3  CM"),
        ("i", "en", 2, "x"), ("j", "en", 1, ""), ("j", "en", 9, "appended"), ("i", "de", 0, "Spiel")],
        "image_id string, lang string, id int, testo string")
    outcomes = spark.createDataFrame([("i", "en", "approved"), ("j", "en", "approved"), ("k", "en", "max_attempts"),
                                      ("i", "de", "approved")], "image_id string, lang string, reason string")
    assert sorted(map(tuple, translation_memory(logical, corrected, outcomes).collect())) == [
        ("gioco bello", "de", "Spiel", 1, 1, 1), ("gioco bello", "en", "Fun game", 1, 2, 2)]
