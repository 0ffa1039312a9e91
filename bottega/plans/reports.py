"""Report jobs: supplier sales and stock movements over the backfilled live tables.

Each function takes a Spark session and the folder of raw export tables and
returns a DataFrame; written intermediates go to a fresh run folder in the
shared checkpoint directory.  Where a job takes them, ``live`` names the
folder of live tables that the loads keep, ``publications`` the folder of the
dated copies, and ``one_row_per_sku`` stops repeated catalog SKUs from
multiplying the totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.numbers import utc_date
from bottega.operators import baskets as B
from bottega.operators import catalog as C
from bottega.operators import forecast as FC
from bottega.operators import margins as M
from bottega.operators import price_lists as PL
from bottega.operators import reports as R
from bottega.operators.common import SPREAD_KEY
from bottega.plans.shipping import classified_items, shipping_fees
from bottega.plans.warehouse import Warehouse
from bottega.sources import sinks, tables
from bottega.sources.live import LiveTables

# Publication day used when a job is run without one.
DEFAULT_DAY = dt.date(2025, 12, 31)


def _catalog(wh: Warehouse, one_row_per_sku: bool = False) -> DataFrame:
    catalog = wh.order_catalog()
    return C.one_row_per_sku(catalog) if one_row_per_sku else catalog.drop("article_id")


def shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled order lines that have shipped."""
    return R.shipped_lines(Warehouse(spark, data_dir).backfilled(config.ORDER_LINES))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped lines with catalog and order-header attributes."""
    wh = Warehouse(spark, data_dir)
    return R.order_facts(R.shipped_lines(wh.backfilled(config.ORDER_LINES)), _catalog(wh),
                         wh.backfilled(config.ORDER_HEADERS))


def _supplier_inputs(wh: Warehouse, one_row_per_sku: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shipped lines, catalog and order headers, each to be read once."""
    wh.prepare(lambda: wh.with_history(config.ORDER_LINES), lambda: wh.with_history(config.ORDER_HEADERS),
               wh.order_catalog)
    return (R.shipped_lines(wh.with_history(config.ORDER_LINES)), _catalog(wh, one_row_per_sku),
            wh.with_history(config.ORDER_HEADERS))


def supplier_table(wh: Warehouse, one_row_per_sku: bool = False) -> DataFrame:
    """The supplier sales by month and day with exact decimal measures, written once per run."""
    return wh._store("reports/supplier", lambda: R.supplier_sales(
        *_supplier_inputs(wh, one_row_per_sku)).drop(SPREAD_KEY))


def supplier_report_daily(spark: SparkSession, data_dir: str, live: str | None = None,
                          one_row_per_sku: bool = False) -> DataFrame:
    """Shipped sales per product, supplier, country, payment method and shipping day."""
    sales = supplier_table(Warehouse(spark, data_dir, live), one_row_per_sku)
    return R.supplier_output(R.supplier_days(sales), R.SUPPLIER_KEYS)


def monthly_supplier(wh: Warehouse, one_row_per_sku: bool = False) -> DataFrame:
    """Monthly supplier sales in published form, summed from the daily ones that this run's table holds beside them."""
    keys = [k for k in R.SUPPLIER_KEYS if k != "data_spedizione"]
    return R.supplier_output(supplier_table(wh, one_row_per_sku), keys)


def supplier_report_monthly(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY, live: str | None = None,
                            publications: str | None = None, one_row_per_sku: bool = False) -> DataFrame:
    """Monthly supplier report, published as a dated copy (newest 10 kept), newest month first."""
    wh = Warehouse(spark, data_dir, live)
    monthly = monthly_supplier(wh, one_row_per_sku)
    publications = publications or f"{wh.root}/published"
    stored = sinks.publish_dated(monthly, publications, "supplier", day).drop("report", "report_date")
    sinks.prune_copies(spark, publications, config.RETAIN_COPIES)
    return R.report_order(stored, "anno_spedizione", "mese_spedizione")


def publish_dated_reports(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY,
                          report: str = "supplier") -> DataFrame:
    """Publish the monthly supplier report twice on one day; the stored copy is returned once."""
    wh = Warehouse(spark, data_dir)
    monthly = monthly_supplier(wh)
    publications = f"{wh.root}/published"
    sinks.publish_dated(monthly, publications, report, day)
    stored = sinks.publish_dated(monthly, publications, report, day)
    return stored.select("report", "report_date", "sku", "fornitore", "anno_spedizione", "mese_spedizione",
                         "prezzo_totale", "tot_qta_spedita")


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supplier rows with their reading position (year, month, supplier descending).

    A product's rows of one month and supplier look alike here, so they are
    sorted as one row with their number and repeated afterwards.  The sort is
    distributed (range partitioning, tie-broken by SKU so one large
    supplier-month still spreads over many tasks); positions are the
    partition's offset plus the row's index inside it, with the offsets taken
    from per-partition counts, so no step sees all rows at once.
    """
    wh = Warehouse(spark, data_dir)
    shown = ["anno_spedizione", "mese_spedizione", "fornitore", "sku"]
    monthly = R.supplier_output(R.supplier_sales(*_supplier_inputs(wh)), [*shown, SPREAD_KEY])
    products = monthly.groupBy(*shown, SPREAD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    ordered = products.orderBy(F.col("anno_spedizione").desc_nulls_last(), F.col("mese_spedizione").desc_nulls_last(),
                               F.col("fornitore").desc_nulls_last(), F.col("sku").asc_nulls_last())
    numbered = ordered.select(*shown, F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        *shown, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    numbered = sinks.overwrite_table(numbered, f"{wh.root}/reports/report_order")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_id") - F.col("_first")) + 1
    return ranked.select(pos.cast("bigint").alias("pos"), "anno_spedizione", "mese_spedizione", "fornitore", "sku")


def stock_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled movements with the product's supplier."""
    wh = Warehouse(spark, data_dir)
    return R.stock_facts(wh.backfilled(config.MOVEMENTS), _catalog(wh))


def stock_daily_table(wh: Warehouse, one_row_per_sku: bool = False) -> DataFrame:
    """The daily stock-movement table, written once per run."""
    def build() -> DataFrame:
        wh.prepare(lambda: wh.backfilled(config.MOVEMENTS), wh.order_catalog)
        return R.stock_movements_daily(wh.backfilled(config.MOVEMENTS), _catalog(wh, one_row_per_sku))
    return wh._store("reports/stock_daily", build)


def stock_report_daily(spark: SparkSession, data_dir: str, live: str | None = None,
                       one_row_per_sku: bool = False) -> DataFrame:
    """Net movement quantity per product, supplier, site, raw movement date and classification."""
    return stock_daily_table(Warehouse(spark, data_dir, live), one_row_per_sku)


def stock_report_monthly(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY, live: str | None = None,
                         publications: str | None = None, one_row_per_sku: bool = False) -> DataFrame:
    """Monthly movement totals, published as a dated copy (newest 10 kept), newest month first."""
    wh = Warehouse(spark, data_dir, live)
    monthly = R.stock_movements_monthly(stock_daily_table(wh, one_row_per_sku))
    publications = publications or f"{wh.root}/published"
    stored = sinks.publish_dated(monthly, publications, "stock", day).drop("report", "report_date")
    sinks.prune_copies(spark, publications, config.RETAIN_COPIES)
    return R.report_order(stored, "anno_movimento", "mese_movimento")


def stock_cover(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, window: int = 90,
                live: str | None = None) -> DataFrame:
    """Days each product's stock lasts at the sales rate of the ``window`` days up to ``as_of``.

    ``as_of`` is the day of the latest movement unless given.
    """
    wh = Warehouse(spark, data_dir, live)
    wh.prepare(lambda: wh.backfilled(config.MOVEMENTS), lambda: wh.backfilled(config.ORDER_LINES), wh.order_catalog)
    return R.stock_cover(wh.backfilled(config.MOVEMENTS), R.shipped_lines(wh.backfilled(config.ORDER_LINES)),
                         _catalog(wh, True), as_of, window)


def stockouts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, window: int = 90,
              live: str | None = None) -> DataFrame:
    """When each product was out of stock up to ``as_of``, and the sales that this probably cost.

    ``as_of`` is the day of the latest movement unless given; sales of the ``window`` days before count.
    """
    wh = Warehouse(spark, data_dir, live)
    wh.prepare(lambda: wh.backfilled(config.MOVEMENTS), lambda: wh.backfilled(config.ORDER_LINES))
    return R.stockouts(wh.backfilled(config.MOVEMENTS), R.shipped_lines(wh.backfilled(config.ORDER_LINES)), as_of, window)


def bought_together(spark: SparkSession, data_dir: str, live: str | None = None) -> DataFrame:
    """Pairs of products that share orders, shipped or not."""
    wh = Warehouse(spark, data_dir, live)
    return B.bought_together(sinks.overwrite_table(
        B.baskets(wh.backfilled(config.ORDER_LINES)), wh.path("reports/baskets")))


def price_list_impact(spark: SparkSession, data_dir: str, live: str | None = None) -> DataFrame:
    """What each carrier price list changes in every product's shipping fees, and its cost at the units sold."""
    wh = Warehouse(spark, data_dir, live)
    wh.prepare(lambda: wh.backfilled(config.ORDER_LINES), lambda: wh.backfilled(config.ORDER_HEADERS))
    sales = M.market_sales(R.shipped_lines(wh.backfilled(config.ORDER_LINES)), wh.backfilled(config.ORDER_HEADERS))
    replies = wh.raw("model_replies")
    bands = sinks.overwrite_table(PL.bands_in_force(replies), wh.path("reports/bands_in_force"))
    return PL.price_list_impact(classified_items(spark, data_dir), bands, PL.price_lists(replies), sales)


def product_margins(spark: SparkSession, data_dir: str, live: str | None = None) -> DataFrame:
    """What each product earns per shipping market after goods and shipping costs."""
    wh = Warehouse(spark, data_dir, live)
    wh.prepare(lambda: wh.backfilled(config.ORDER_LINES), lambda: wh.backfilled(config.ORDER_HEADERS), wh.order_catalog)
    return M.product_margins(R.shipped_lines(wh.backfilled(config.ORDER_LINES)), wh.backfilled(config.ORDER_HEADERS),
                             _catalog(wh, True), shipping_fees(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str, weeks: int = 4, live: str | None = None) -> DataFrame:
    """Units that each product should sell in each of the next ``weeks``, and how well the last ones were forecast."""
    return FC.sales_forecast(R.shipped_lines(Warehouse(spark, data_dir, live).backfilled(config.ORDER_LINES)), weeks)


def retained_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of each report on every snapshot day, prune, and list the survivors.

    The copies are built from the distinct UTC dates of the snapshot listing;
    pruning keeps each report's newest dates (10 for reports, 4 for the
    catalog) and retires the rest.
    """
    files = tables.read_table(spark, data_dir, "snapshot_files")
    dates = files.select(utc_date(F.col("created_time")).alias("report_date")).filter(F.col("report_date").isNotNull())
    root = f"{tables.new_run_folder(spark, 'published')}/copies"
    for report in config.RETAIN_COPIES:
        LiveTables(spark, root).replace(report, dates.distinct(), F.col("report_date"))
    sinks.prune_copies(spark, root, config.RETAIN_COPIES)
    return sinks.published_copies(spark, root)
