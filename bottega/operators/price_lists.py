"""What new carrier price lists change in the shipping fees of the products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bottega import config
from bottega.functions.text import trim_all
from bottega.operators import rates as RT
from bottega.operators import shipping as S


def price_lists(replies: DataFrame) -> DataFrame:
    """Price lists numbered from 0 in the order in which they were complete, ``upto`` being that moment.

    There is one row per file that a carrier sent, so they fit in one array.
    """
    lists = replies.filter((F.col("task") == "rate_rows") & F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.max("received_at").alias("upto"))
    ordered = lists.agg(F.array_sort(F.collect_list(F.struct("upto", "source_file"))).alias("lists"))
    return ordered.select(F.posexplode("lists").alias("price_list", "_l")).select("price_list", "_l.*")


def bands_in_force(replies: DataFrame) -> DataFrame:
    """The rate bands after each price list; a card that a list lacks, or has unreadable, keeps its older rows."""
    keep = ["price_list"]
    chosen = RT.replies_in_force(replies, price_lists(replies))
    return S.market_bands(RT.unify_rate_cards(RT.rate_cards(replies, chosen, keep), keep), keep=keep)


def fees_per_list(items: DataFrame, bands: DataFrame) -> DataFrame:
    """Per SKU a map from price list to its highest fee above 0 in each market; ``items`` are classified ones.

    Rows that are priced alike are reduced to one before they meet the bands.
    """
    alike = items.select(trim_all(F.col("SKU")).alias("sku"), "TABELLA", "CLASSE", "billable_g").filter(
        F.col("sku").isNotNull()).distinct()
    fees = {market: F.col(f"Trasporto {market}") for market in config.MARKETS}
    highest = S.fee_columns(alike, bands, keep=["price_list"]).groupBy("sku", "price_list").agg(
        *[F.max(F.when(fee > 0, fee)).alias(market) for market, fee in fees.items()])
    entry = F.when(F.col("price_list").isNotNull(), F.struct("price_list", F.struct(*config.MARKETS)))
    return highest.groupBy("sku").agg(F.map_from_entries(F.collect_list(entry)).alias("fees"))


def price_list_impact(items: DataFrame, bands: DataFrame, lists: DataFrame, sales: DataFrame) -> DataFrame:
    """Fee before and after each price list but the first, per SKU and market, and its cost at the units sold.

    ``sales`` holds sku, market and units.  A product without a fee above 0 has none, and then no extra cost either.
    """
    names = [row.source_file for row in lists.orderBy("price_list").collect()]
    changes = F.array(*[F.struct(F.lit(name), F.lit(at)) for at, name in enumerate(names) if at]).cast(
        "array<struct<source_file: string, at: int>>")
    rows = fees_per_list(items, bands).withColumn("change", F.explode(changes))
    before, after = F.col("fees")[F.col("change.at") - 1], F.col("fees")[F.col("change.at")]
    markets = F.array(*[F.struct(F.lit(market).alias("market"), before[market].alias("fee_before"),
                                 after[market].alias("fee_after")) for market in config.MARKETS])
    rows = rows.select("change.source_file", "sku", F.explode(markets).alias("_m")).select("source_file", "sku", "_m.*")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return rows.join(sales.select("sku", "market", "units"), ["sku", "market"], "left").select(
        "source_file", "sku", "market", "fee_before", "fee_after", units.alias("units"),
        (units * (F.col("fee_after") - F.col("fee_before"))).alias("extra_cost"))
