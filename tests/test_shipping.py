"""Shipping: the 21 worked parcels (sides, weights, billable grams and class)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bottega.operators import shipping as S

# TABELLA, DIMENSIONI, PESO (text or number), billable grams, class.
PARCELS = [
    ("A", "20x10x1", "80", 80, "Busta leggera"),
    ("A", "30 x 20 x 2,5 cm", "200 g", 300, "Busta standard"),
    ("A", "4x30x20", "500", 500, "Busta grande"),
    ("A", "30x20x6", "n/d", 720, "Busta extra large"),
    ("A", "Ø10 x 30", "1.200", 1200, "Pacco piccolo"),
    ("A", "40x30x20", "3000", 4800, "Pacco standard"),
    ("A", "60x10x10", "1.700,5", 1700.5, "Fuori misura piccolo"),
    ("A", "100x20x10", "2000", 4000, "Fuori misura standard leggero"),
    ("A", "100x30x30", "5000", 18000, "Fuori misura standard pesante"),
    ("A", "120x20x10", "1000", 4800, "Fuori misura standard grande"),
    ("A", "150x20x10", "30.000", 30000, "Fuori misura pesante"),
    ("A", "30x20", "1,5 kg", 1.5, "Tipo A - Fuori range / Non classificato"),
    ("B", "30x20x7", "9000", 840, "Pacco piccolo 1"),
    ("B", "30x20x9", "100", 1080, "Pacco piccolo 2"),
    ("B", "30x20x12", "100", 1440, "Pacco piccolo 3"),
    ("B", "40x30x6", "100", 1440, "Pacco medio 1"),
    ("B", "40x30x20", "100", 4800, "Pacco medio 2"),
    ("B", "45x34x10", "100", 3060, "Pacco grande 1"),
    ("B", "45x34x26", "100", 7956, "Pacco grande 2"),
    ("B", "50x10x10", "100", 1000, "Tipo B - Fuori range / Non classificato"),
    ("a", "10.5 x 20 x 3", "80", 200, "Tabella sconosciuta"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, t, d, (w, None)) for i, (t, d, w, _, _) in enumerate(PARCELS)]
    items = spark.createDataFrame(rows, "row_no int, TABELLA string, DIMENSIONI string, "
                                        "PESO struct<text string, num double>")
    return {r.row_no: r for r in S.classify_size(S.billable_weight(S.parcels(items))).collect()}


@pytest.mark.parametrize("i", range(len(PARCELS)))
def test_worked_parcel(classified, i):
    _, _, _, billable, klass = PARCELS[i]
    row = classified[i]
    assert row.billable_g == pytest.approx(billable)
    assert row.CLASSE == klass


def test_class_ignores_side_order(spark):
    items = spark.createDataFrame([(0, "A", "20x30x6", ("100", None)), (1, "A", "6x20x30", ("100", None))],
                                  "row_no int, TABELLA string, DIMENSIONI string, PESO struct<text string, num double>")
    got = {r.CLASSE for r in S.classify_size(S.billable_weight(S.parcels(items))).collect()}
    assert got == {"Busta extra large"}


def test_blank_table_defaults_to_a(spark):
    items = spark.createDataFrame([(0, " ", "20x10x1", (None, 80.0)), (1, None, "20x10x1", (None, 80.0))],
                                  "row_no int, TABELLA string, DIMENSIONI string, PESO struct<text string, num double>")
    got = [r.CLASSE for r in S.classify_size(S.billable_weight(S.parcels(items))).select("CLASSE").collect()]
    assert got == ["Busta leggera", "Busta leggera"]


def test_pricing_plan_does_not_shuffle_items(spark):
    items = spark.createDataFrame([(0, "A", "20x10x1", ("80", None))],
                                  "row_no int, TABELLA string, DIMENSIONI string, PESO struct<text string, num double>")
    out = S.classify_size(S.billable_weight(S.parcels(items)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert out.filter(F.col("CLASSE").isNull()).count() == 0
