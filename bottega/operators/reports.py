"""Supplier sales and stock movement reports, daily then monthly.

Money is summed as exact decimals and cast to double only on output, so
totals never depend on row order.  Both daily reports pre-aggregate the
fact rows before they meet the catalog: the catalog join may repeat a SKU
k times, but each copy only sees that SKU's already-reduced groups, so a
SKU holding a large share of all lines never becomes one skewed join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bottega.functions.numbers import REPORT_MONEY, compact_date, date_parts, parse_decimal_comma
from bottega.functions.text import strip_quotes, trim_all
from bottega.operators.common import SPREAD_KEY, left_join_present_keys, null_key_spread

SENTINEL_DATE = "000000"

SUPPLIER_KEYS = ["sku", "fornitore", "costo", "iva", "nazione_des", "pagamento_def", "nome",
                 "data_spedizione", "anno_spedizione", "mese_spedizione"]
SUPPLIER_MEASURES = ["prezzo_totale", "tot_qta_spedita", "qta_gratuita", "prezzo_unitario"]
STOCK_KEYS = ["sku", "fornitore", "magazzino", "DATA_MOVIMENTO", "anno_movimento", "mese_movimento",
              "CLASSIFICAZIONE"]


def shipped_lines(lines: DataFrame) -> DataFrame:
    """Lines whose shipping date is present and not the 000000 sentinel."""
    return lines.filter(trim_all(F.col("DATA_SPEDIZIONE")) != SENTINEL_DATE)


def catalog_for_orders(catalog: DataFrame) -> DataFrame:
    return catalog.select("sku", "fornitore", "costo", "iva", "name")


def headers_for_orders(headers: DataFrame) -> DataFrame:
    return headers.select("ORDINE", "NAZIONE_DES", F.col("newnew").alias("pagamento_def"))


def order_facts(shipped: DataFrame, catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Shipped lines with catalog supplier, cost, VAT and name and the order's country and payment."""
    with_cat = left_join_present_keys(shipped, catalog_for_orders(catalog), ["sku"])
    facts = left_join_present_keys(with_cat, headers_for_orders(headers), ["ORDINE"])
    return facts.select("ORDINE", "NUMERO_RIGA", "sku", "qta_spedita", "DATAISO", "PREZZO_UNITARIO",
                        "PREZZO_TOTALE", "fornitore", "costo", "iva", "name", "NAZIONE_DES", "pagamento_def")


def _unit_price(total: Column, qty: Column) -> Column:
    """Revenue per unit, NULL at zero units.

    The sums stay exact decimals; the quotient is taken in double, because a
    decimal quotient would be rounded to a fixed scale before publication.
    """
    return F.when(qty != 0, F.try_divide(total.cast("double"), qty.cast("double")))


def _daily_groups(shipped: DataFrame, catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Daily supplier sales, all rows of one SKU and ``SPREAD_KEY`` in one partition.

    Lines join their header first (one row per order, NULL orders bypass the
    join), are reduced per SKU, country, payment and day, and only then meet
    the catalog, whose rows multiply each reduced group exactly as they would
    multiply the raw lines.  ``SPREAD_KEY`` follows from the other keys, so
    grouping by it too changes no group, and no rows move after that join.
    """
    unit = parse_decimal_comma(F.col("PREZZO_UNITARIO"), "double")
    lines = shipped.select("sku", "ORDINE", "qta_spedita", "PREZZO_TOTALE", F.when(unit == 0, F.col("qta_spedita")).alias("_free"),
                           F.substring(trim_all(F.col("DATAISO")), 1, 8).alias("_date"))
    with_head = left_join_present_keys(lines, headers_for_orders(headers), ["ORDINE"], spread_by=["sku", "_date"])
    partial = with_head.groupBy("sku", F.col("NAZIONE_DES").alias("nazione_des"), "pagamento_def", "_date").agg(
        F.sum(parse_decimal_comma(F.col("PREZZO_TOTALE"), REPORT_MONEY)).alias("_total"),
        F.sum("qta_spedita").alias("_qty"), F.sum("_free").alias("_free"))
    day, year, month = date_parts(F.col("_date"))
    dated = partial.select("*", day.alias("data_spedizione"), year.alias("anno_spedizione"),
                           month.alias("mese_spedizione")).drop("_date")
    spread = null_key_spread("sku", "nazione_des", "pagamento_def", "anno_spedizione", "mese_spedizione")
    cat = catalog_for_orders(catalog).filter(F.col("sku").isNotNull()).select(
        "sku", F.lit(0).cast("long").alias(SPREAD_KEY), "fornitore",
        parse_decimal_comma(F.col("costo"), REPORT_MONEY).alias("costo"), "iva", strip_quotes(F.col("name")).alias("nome"))
    joined = dated.withColumn(SPREAD_KEY, spread.cast("long")).join(cat, ["sku", SPREAD_KEY], "left")
    daily = joined.groupBy(*SUPPLIER_KEYS, SPREAD_KEY).agg(
        F.sum("_total").alias("prezzo_totale"),
        F.sum("_qty").alias("tot_qta_spedita"),
        F.sum("_free").alias("qta_gratuita"))
    return daily.withColumn("prezzo_unitario", _unit_price(F.col("prezzo_totale"), F.col("tot_qta_spedita")))


def supplier_sales_daily(shipped: DataFrame, catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Daily supplier sales with exact decimal measures (``prezzo_totale`` decimal)."""
    return _daily_groups(shipped, catalog, headers).drop(SPREAD_KEY)


def supplier_sales(shipped: DataFrame, catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly supplier sales, each row with its daily rows in ``days``: at most one per day of the month and one undated.

    ``SPREAD_KEY`` stays among the columns: grouping by it and the SKU, and by others, moves no rows.
    """
    return supplier_sales_monthly(_daily_groups(shipped, catalog, headers), [SPREAD_KEY], F.collect_list(
        F.struct("data_spedizione", *SUPPLIER_MEASURES)).alias("days"))


def supplier_days(sales: DataFrame) -> DataFrame:
    """The daily rows of ``supplier_sales``."""
    return sales.drop(*SUPPLIER_MEASURES).select("*", F.inline("days")).select(*SUPPLIER_KEYS, *SUPPLIER_MEASURES)


def supplier_sales_monthly(daily: DataFrame, more_keys: Sequence[str] = (), *more: Column) -> DataFrame:
    """Monthly supplier sales from the daily ones; the unit price is recomputed from the sums."""
    keys = [k for k in SUPPLIER_KEYS if k != "data_spedizione"]
    monthly = daily.groupBy(*keys, *more_keys).agg(
        F.sum("prezzo_totale").alias("prezzo_totale"),
        F.sum("tot_qta_spedita").alias("tot_qta_spedita"),
        F.sum("qta_gratuita").alias("qta_gratuita"), *more)
    return monthly.withColumn("prezzo_unitario", _unit_price(F.col("prezzo_totale"), F.col("tot_qta_spedita")))


def supplier_output(df: DataFrame, keys: list[str]) -> DataFrame:
    """Published form: money as double, measures in report order."""
    return df.select(
        *[F.col(k).cast("double").alias(k) if k == "costo" else F.col(k) for k in keys],
        F.col("prezzo_totale").cast("double").alias("prezzo_totale"),
        F.col("tot_qta_spedita").cast("bigint").alias("tot_qta_spedita"),
        F.col("prezzo_unitario").cast("double").alias("prezzo_unitario"),
        F.col("qta_gratuita").cast("bigint").alias("qta_gratuita"))


def report_order(df: DataFrame, year: str, month: str) -> DataFrame:
    """Year, month and supplier, all descending, NULLs last.

    The other columns follow, so one large supplier-month spreads over many tasks.
    """
    first = [year, month, "fornitore"]
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in first], *[c for c in df.columns if c not in first])


def stock_facts(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movements with the product's supplier; a SKU in k catalog rows repeats the movement k times."""
    cat = catalog.select(F.col("sku").alias("SKU"), "fornitore")
    facts = left_join_present_keys(movements, cat, ["SKU"])
    return facts.select("SKU", "MAGAZZINO", "DATA_MOVIMENTO", "DOCUMENTO", "NOMEFILE", "ID", "QTA",
                        "CLASSIFICAZIONE", "fornitore")


def stock_movements_daily(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Net quantity per SKU, supplier, site, raw movement date and classification (a flow)."""
    partial = movements.groupBy("SKU", "MAGAZZINO", "DATA_MOVIMENTO", "CLASSIFICAZIONE").agg(
        F.sum("QTA").alias("_qty"))
    cat = catalog.select(F.col("sku").alias("SKU"), "fornitore")
    joined = left_join_present_keys(partial, cat, ["SKU"])
    daily = joined.groupBy(
        F.col("SKU").alias("sku"), "fornitore", F.col("MAGAZZINO").alias("magazzino"), "DATA_MOVIMENTO",
        F.substring("DATA_MOVIMENTO", 1, 4).alias("anno_movimento"),
        F.substring("DATA_MOVIMENTO", 5, 2).alias("mese_movimento"),
        "CLASSIFICAZIONE",
    ).agg(F.sum("_qty").cast("bigint").alias("tot_qta"))
    return daily.select(*STOCK_KEYS, "tot_qta")


def stock_movements_monthly(daily: DataFrame) -> DataFrame:
    """The daily stock report summed again without the movement date."""
    keys = [k for k in STOCK_KEYS if k != "DATA_MOVIMENTO"]
    return daily.groupBy(*keys).agg(F.sum("tot_qta").cast("bigint").alias("tot_qta"))


def stock_cover(movements: DataFrame, shipped: DataFrame, catalog: DataFrame, as_of: dt.date | None,
                window: int) -> DataFrame:
    """Stock, recent sales and days of stock left per SKU; ``catalog`` has one row per SKU.

    Movements without a real day count as stock, sales without one don't count.  Without recent sales the stock has
    no end, so ``days_left`` is NULL.
    """
    moved, sold = compact_date(F.col("DATA_MOVIMENTO"))[0], compact_date(F.col("DATAISO"))[0]
    last = F.lit(as_of or movements.agg(F.max(moved)).first()[0]).cast("date")
    stock = movements.select(F.col("SKU").alias("sku"), F.when(moved.isNull() | (moved <= last), F.col("QTA")).alias("_in"),
                             F.lit(None).cast("bigint").alias("_out"))
    sales = shipped.select("sku", F.lit(None).cast("bigint").alias("_in"), F.when(
        (sold <= last) & (sold > F.date_sub(last, window)), F.col("qta_spedita")).alias("_out"))
    totals = stock.unionByName(sales).filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("on_hand"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("units_sold"))
    left = F.when(F.col("units_sold") > 0, F.greatest("on_hand", F.lit(0)) * window / F.col("units_sold"))
    return totals.join(catalog.select("sku", "fornitore"), "sku", "left").select(
        "sku", "fornitore", "on_hand", "units_sold", left.cast("double").alias("days_left"))


def stockouts(movements: DataFrame, shipped: DataFrame, as_of: dt.date | None, window: int) -> DataFrame:
    """Runs of days on which a SKU had no stock, with the units that its sales before suggest were lost.

    Movements and sales are first reduced to one row per SKU and day, so what a SKU takes in one task is bounded by the
    calendar.  Stock stays as it is between two such rows.  Movements without a real day count from the start; sales
    without one don't count.  A run that lasts up to ``as_of`` has no last day.
    """
    moved, sold = compact_date(F.col("DATA_MOVIMENTO"))[0], compact_date(F.col("DATAISO"))[0]
    last = F.lit(as_of or movements.agg(F.max(moved)).first()[0]).cast("date")
    changes = movements.select(F.col("SKU").alias("sku"), moved.alias("day"), F.coalesce("QTA", F.lit(0)).alias("_in"))
    sales = shipped.select("sku", sold.alias("day"), F.coalesce("qta_spedita", F.lit(0)).alias("_out"))
    daily = changes.unionByName(sales.filter(F.col("day").isNotNull()), allowMissingColumns=True).filter(
        F.col("sku").isNotNull() & (F.col("day").isNull() | (F.col("day") <= last))).groupBy("sku", "day").agg(
        F.sum("_in").alias("_in"), F.coalesce(F.sum("_out"), F.lit(0)).alias("_out"))
    by_day = Window.partitionBy("sku").orderBy(F.unix_date("day").asc_nulls_first())
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = daily.select(
        "sku", "day", (F.coalesce(F.sum("_in").over(upto), F.lit(0)) <= 0).alias("_empty"),
        F.max(F.col("_in").isNotNull() & F.col("day").isNotNull()).over(upto).alias("_begun"),
        F.coalesce(F.sum("_out").over(by_day.rangeBetween(-window, -1)), F.lit(0)).alias("_recent"),
        F.lead("day").over(by_day).alias("_next")).filter(F.col("day").isNotNull() & F.col("_begun"))
    run = F.sum((~F.col("_empty")).cast("int")).over(upto)
    runs = levels.withColumn("_run", run).filter("_empty").groupBy("sku", "_run").agg(
        F.min("day").alias("first_day"), F.min_by("_recent", "day").alias("_recent"),
        F.max(F.coalesce("_next", F.date_add(last, 1))).alias("_end"), F.bool_or(F.col("_next").isNull()).alias("_lasts"))
    days = F.datediff("_end", "first_day")
    return runs.select(
        "sku", "first_day", F.when(~F.col("_lasts"), F.date_sub("_end", 1)).alias("last_day"), days.alias("days"),
        F.greatest(F.col("_recent") * days / window, F.lit(0.0)).cast("double").alias("lost_units"))
