"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that one task pairs with the others.
PRODUCTS_AT_ONCE = 256


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order and product in it; lines without order number or SKU are left out."""
    return lines.select("ORDINE", "sku").filter(F.col("ORDINE").isNotNull() & F.col("sku").isNotNull()).distinct()


def pair_counts(bought: DataFrame) -> DataFrame:
    """In how many orders each pair of products meets, the lower SKU first.

    An order becomes a sorted array, which holds each product once and so is bounded by the catalog.  Equal orders are
    then counted together.  Large ones are cut at every ``PRODUCTS_AT_ONCE`` products, and each part goes to a task of
    its own, where its products meet all later ones of the order.
    """
    orders = bought.groupBy("ORDINE").agg(F.array_sort(F.collect_list("sku")).alias("skus")).filter(F.size("skus") > 1)
    parts = orders.select("skus", F.explode(F.sequence(F.lit(0), F.size("skus") - 1, F.lit(PRODUCTS_AT_ONCE))).alias("start"))
    parts = parts.groupBy("skus", "start").agg(F.count(F.lit(1)).alias("n"))
    first = parts.select("skus", "start", "n", F.posexplode(F.slice("skus", F.col("start") + 1, PRODUCTS_AT_ONCE)).alias(
        "at", "sku_a"))
    later = F.slice("skus", F.col("start") + F.col("at") + 2, F.size("skus"))
    return first.select("sku_a", F.explode(later).alias("sku_b"), "n").groupBy("sku_a", "sku_b").agg(
        F.sum("n").alias("orders_both"))


def bought_together(bought: DataFrame) -> DataFrame:
    """How many orders each pair of products shares, and how that compares with chance.

    ``bought`` are stored ``baskets``, as they are read several times.  ``lift`` is 1 for products that meet as often as
    chance would have it, and more for those that belong together.
    """
    orders = bought.agg(F.count_distinct("ORDINE")).first()[0]
    single = bought.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    pairs = pair_counts(bought)
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"sku_{side}", f"orders_{side}"), f"sku_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("sku_a", "sku_b", "orders_a", "orders_b", "orders_both",
                        (F.col("orders_both").cast("double") * orders / chance).alias("lift"))
