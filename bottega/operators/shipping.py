"""Shipping fees: sizes and weights from free text, size classes, and per-market fees.

Pricing is shuffle-free for the items: the rate table is one small row per
(market, rate table, class) holding that class's sorted band array; it is
size-checked and broadcast, and each item's four fees become array lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bottega import config
from bottega.config import SizeClass
from bottega.functions.numbers import parse_dimensions, parse_weight
from bottega.functions.text import trim_all


def default_blank(c: Column | None, value: str) -> Column:
    """NULL, white-space-only or absent -> ``value``; anything else is kept as it is."""
    if c is None:
        return F.lit(value)
    return F.when(c.isNull() | (trim_all(c) == ""), F.lit(value)).otherwise(c)


def parcels(items: DataFrame, dot_decimal: bool = False) -> DataFrame:
    """Items with three sides, actual weight (grams) and rate table (blank -> A)."""
    d1, d2, d3 = parse_dimensions(F.col("DIMENSIONI"), dot_decimal)
    return items.withColumn("TABELLA", default_blank(F.col("TABELLA"), "A")).select(
        "*", d1.alias("d1"), d2.alias("d2"), d3.alias("d3"),
        parse_weight(F.col("PESO.text"), F.col("PESO.num")).alias("PESO_G"),
    )


def billable_weight(df: DataFrame) -> DataFrame:
    """volumetric_g = d1*d2*d3/5; table B bills that, others the larger of it and the weight."""
    vol = F.col("d1") * F.col("d2") * F.col("d3") / F.lit(config.VOLUMETRIC_DIVISOR)
    billable = F.when(F.col("TABELLA") == "B", vol).otherwise(F.greatest(vol, F.col("PESO_G")))
    return df.withColumn("volumetric_g", vol).withColumn("billable_g", billable)


def _fits(rule: SizeClass, short: Column, middle: Column, long: Column) -> Column:
    cond = F.col("billable_g") <= F.lit(rule.billable)
    for limit, side in ((rule.short, short), (rule.middle, middle), (rule.long, long)):
        if limit is not None:
            cond = cond & (side <= F.lit(limit))
    if rule.volumetric is not None:
        cond = cond & (F.col("volumetric_g") <= F.lit(rule.volumetric))
    return cond


def size_class(rules: Sequence[SizeClass] = config.SIZE_CLASSES) -> Column:
    """Class of a row with d1..d3, billable_g, volumetric_g and tabella, by the ordered rules."""
    sides = F.array_sort(F.array("d1", "d2", "d3"))
    short, middle, long = F.get(sides, 0), F.get(sides, 1), F.get(sides, 2)
    complete = F.col("d1").isNotNull() & F.col("d2").isNotNull() & F.col("d3").isNotNull()
    out = F.when(~F.col("TABELLA").isin("A", "B"), F.lit(config.UNKNOWN_TABLE))
    for table in ("B", "A"):
        for rule in [r for r in rules if r.table == table]:
            out = out.when((F.col("TABELLA") == table) & complete & _fits(rule, short, middle, long),
                           F.lit(rule.name))
    return out.otherwise(F.concat(F.lit("Tipo "), F.col("TABELLA"), F.lit(" - Fuori range / Non classificato")))


def classify_size(df: DataFrame, rules: Sequence[SizeClass] = config.SIZE_CLASSES) -> DataFrame:
    return df.withColumn("CLASSE", size_class(rules))


def class_steps(rules: Sequence[SizeClass] = config.SIZE_CLASSES) -> Column:
    """Map from (table, class) key 'T|class' to its weight step in grams (0 = flat)."""
    pairs: list[Column] = []
    for r in rules:
        pairs += [F.lit(f"{r.table}|{r.name}"), F.lit(r.step)]
    return F.create_map(*pairs)


def rate_bands(rates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (market, tabella, classe), and ``keep`` if given, with its bands sorted by weight.

    A rate row with NULL band counts, at band 0, only when its class has no
    other row.
    """
    has_band = F.max(F.col("band_g").isNotNull().cast("int")).over(
        Window.partitionBy(*keep, "market", "tabella", "classe"))
    usable = rates.withColumn("_has", has_band).filter(F.col("band_g").isNotNull() | (F.col("_has") == 0))
    band = F.struct(F.coalesce(F.col("band_g"), F.lit(0)).alias("band_g"),
                    F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
                    F.coalesce(F.col("increment"), F.lit(0.0)).alias("increment"))
    return usable.groupBy(*keep, "market", "tabella", "classe").agg(F.array_sort(F.collect_list(band)).alias("bands"))


def _fee(bands: Column, step: Column, billable: Column) -> tuple[Column, Column]:
    """(fee, status) of one item in one market from that market's sorted bands for its class.

    Flat classes (step 0) take the lowest band at or above the billable
    weight and pay its price; stepped classes take their lowest band and add
    one increment per started step above it.  No class, no rate or no band
    gives 0 with status no_class, no_rate or no_band.
    """
    flat_band = F.get(F.filter(bands, lambda b: b.band_g >= billable), 0)
    low_band = F.get(bands, 0)
    over = billable - low_band.band_g
    steps = F.when(over > 0, F.ceil(over / step)).otherwise(F.lit(0))
    fee = F.when(step == 0, flat_band.price).otherwise(low_band.price + steps * low_band.increment)
    status = (F.when(step.isNull(), F.lit("no_class"))
              .when(bands.isNull(), F.lit("no_rate"))
              .when((step == 0) & flat_band.isNull(), F.lit("no_band"))
              .otherwise(F.lit("ok")))
    return F.when(status == "ok", fee.cast("double")).otherwise(F.lit(0.0)), status


def _step(rules: Sequence[SizeClass]) -> Column:
    return F.try_element_at(class_steps(rules), F.concat_ws("|", F.col("TABELLA"), F.col("CLASSE")))


def stepped_fee(items: DataFrame, rates: DataFrame, markets: Sequence[str] = config.MARKETS,
                rules: Sequence[SizeClass] = config.SIZE_CLASSES) -> DataFrame:
    """Fee and status per item and market (long form) from classified items and the long rate table."""
    bands = rate_bands(rates).withColumnRenamed("classe", "CLASSE")
    per_market = items.withColumn("market", F.explode(F.array(*[F.lit(m) for m in markets])))
    joined = per_market.join(bands.withColumnRenamed("tabella", "TABELLA"), ["market", "TABELLA", "CLASSE"], "left")
    fee, status = _fee(F.col("bands"), _step(rules), F.col("billable_g"))
    return joined.withColumn("fee_status", status).withColumn("fee", fee).drop("bands")


def market_bands(rates: DataFrame, markets: Sequence[str] = config.MARKETS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (rate table, class), and ``keep`` if given, with each market's sorted bands as ``bands_<market>``."""
    return rate_bands(rates, keep).groupBy(*keep, F.col("tabella").alias("TABELLA"), F.col("classe").alias("CLASSE")).agg(
        *[F.first(F.when(F.col("market") == m, F.col("bands")), ignorenulls=True).alias(f"bands_{m}")
          for m in markets])


def fee_columns(items: DataFrame, bands: DataFrame, markets: Sequence[str] = config.MARKETS,
                rules: Sequence[SizeClass] = config.SIZE_CLASSES, keep: Sequence[str] = ()) -> DataFrame:
    """Items with one ``Trasporto <market>`` fee column per market, priced row by row.

    ``bands`` is ``market_bands`` output: one small row per class, which
    the planner broadcasts, so the items are not shuffled and the four fees
    are plain projections.  If ``bands`` has several rows per class, told apart by ``keep``, so has the result per item.
    """
    joined = items.join(bands, ["TABELLA", "CLASSE"], "left")
    step = _step(rules)
    fees = [_fee(F.col(f"bands_{m}"), step, F.col("billable_g"))[0].alias(f"Trasporto {m}") for m in markets]
    return joined.select(*items.columns, *keep, *fees)


def priced(items: DataFrame, bands: DataFrame, dot_decimal: bool = False,
           markets: Sequence[str] = config.MARKETS) -> DataFrame:
    """Workbook items with sides, weights, size class and one fee column per market; ``bands`` as for ``fee_columns``."""
    return fee_columns(classify_size(billable_weight(parcels(items, dot_decimal))), bands, markets).select(
        "file_name", "row_no", "SKU", "DIMENSIONI", "TABELLA", "d1", "d2", "d3", "PESO_G",
        "volumetric_g", "billable_g", "CLASSE", *[f"Trasporto {m}" for m in markets])
