"""Margins per product and shipping market.

Every sale is counted once: lines are reduced per order before they meet the order's market, and per product and market
before they meet costs and fees, of which each product has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.numbers import REPORT_MONEY, parse_decimal_comma
from bottega.functions.text import trim_all
from bottega.operators.common import left_join_present_keys

# Market of each destination country.
COUNTRY_MARKETS = {"IT": "IT", "DE": "DE", "FR": "FR", "ES": "SP"}


def order_markets(headers: DataFrame) -> DataFrame:
    """The market of each order whose headers agree on one; orders without a priced market are left out."""
    country = F.upper(trim_all(F.col("NAZIONE_DES")))
    market = F.coalesce(*[F.when(country == name, F.lit(market)) for name, market in COUNTRY_MARKETS.items()], F.lit(""))
    found = headers.filter(F.col("ORDINE").isNotNull()).groupBy("ORDINE").agg(
        F.min(market).alias("market"), F.max(market).alias("_other"))
    return found.filter((F.col("market") == F.col("_other")) & (F.col("market") != "")).select("ORDINE", "market")


def highest_fees(fees: DataFrame) -> DataFrame:
    """Per SKU and market the highest fee above 0 of any workbook row."""
    highest = fees.select(trim_all(F.col("SKU")).alias("sku"), *[f"Trasporto {m}" for m in config.MARKETS]).filter(
        F.col("sku").isNotNull()).groupBy("sku").agg(*[F.max(f"Trasporto {m}").alias(m) for m in config.MARKETS])
    return highest.unpivot("sku", config.MARKETS, "market", "fee").filter(F.col("fee") > 0)


def market_sales(shipped: DataFrame, headers: DataFrame) -> DataFrame:
    """Units and revenue per SKU and market; sales without either form groups of their own."""
    total = parse_decimal_comma(F.col("PREZZO_TOTALE"), REPORT_MONEY)
    orders = shipped.groupBy("sku", "ORDINE").agg(
        F.sum(F.coalesce("qta_spedita", F.lit(0))).alias("units"), F.sum(total).alias("revenue"))
    return left_join_present_keys(orders, order_markets(headers), ["ORDINE"]).groupBy("sku", "market").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def product_margins(shipped: DataFrame, headers: DataFrame, catalog: DataFrame, fees: DataFrame) -> DataFrame:
    """Units, revenue, goods cost, shipping cost and margin per SKU and market.

    ``catalog`` has one row per SKU.  Sales without a SKU or a priced market form groups of their own.  Revenue is NULL
    if no price is readable; a missing cost or fee leaves the cost and the margin NULL.  VAT is not taken out.
    """
    sold = market_sales(shipped, headers)
    costs = catalog.select("sku", parse_decimal_comma(F.col("costo"), REPORT_MONEY).cast("double").alias("_cost"))
    priced = left_join_present_keys(left_join_present_keys(sold, costs, ["sku"]), highest_fees(fees), ["sku", "market"])
    revenue, goods, shipping = F.col("revenue").cast("double"), F.col("units") * F.col("_cost"), F.col("units") * F.col("fee")
    return priced.select("sku", "market", "units", revenue.alias("revenue"), goods.alias("goods_cost"),
                         shipping.alias("shipping_cost"), (revenue - goods - shipping).alias("margin"))
