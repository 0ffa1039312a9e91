"""Plan shape of the main jobs: JVM-only expressions, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from bottega.plans import catalog, ingest, layout, reports, shipping
from data_paths import data_root

JOBS = {
    "supplier_report_monthly": reports.supplier_report_monthly,
    "stock_report_monthly": reports.stock_report_monthly,
    "product_catalog": catalog.product_catalog,
    "load_movements": ingest.load_movements,
    "shipping_fees": shipping.shipping_fees,
    "rate_cards": shipping.rate_cards,
    "localized_layouts": layout.localized_layouts,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_on_the_jvm_without_cartesian_joins(spark, name):
    df = JOBS[name](spark, str(data_root() / "sf0.001"))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_daily_report_reads_only_needed_columns(spark):
    from bottega.operators import reports as R
    from bottega.sources import tables

    lines = tables.read_table(spark, str(data_root() / "sf0.001"), "order_rows")
    shipped = R.shipped_lines(lines).select("sku", "qta_spedita")
    text = plan_text(shipped)
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "PREZZO_TOTALE" not in read_schema and "DATA_SPEDIZIONE" in read_schema


def test_rate_cards_scan_the_replies_once_for_all_cards(spark):
    # Valid replies, malformed ones, and the choice of the newest reply read the table once each.
    text = plan_text(shipping.rate_cards_table(spark, str(data_root() / "sf0.001")))
    assert text.count("FileScan parquet") <= 3
