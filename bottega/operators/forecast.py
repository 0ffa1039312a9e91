"""Weekly sales forecasts with a backtest.

Each product's sales become one array of weekly units over a filled-in calendar, so a forecast is an expression over
that array and needs no shuffle of its own.  A forecast is the mean of all earlier weeks, where a week counts less the
longer ago it is.  How fast the past fades is chosen once for all products, as the rate that would have forecast the
weeks before best; only weeks before the forecast ones take part in that choice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega.functions.numbers import compact_date, date_parts
from bottega.functions.text import trim_all

# What a week weighs against the next one: from a plain mean to the last week alone.
FADING = (1.0, 0.98, 0.95, 0.9, 0.8, 0.6, 0.0)

# Earlier periods that the choice is made on.
TRIALS = 3


def _weekly(sales: DataFrame, last: dt.date) -> DataFrame:
    return sales.filter(F.col("week") <= F.lit(last)).groupBy("sku", "week").agg(F.sum("units").alias("units"))


def weekly_series(sales: DataFrame, last: dt.date) -> DataFrame:
    """One row per SKU: the Monday of its first sale and ``units`` of every week from then to the week of ``last``.

    ``sales`` holds sku, week and units.  A SKU is first reduced to one row per week, however often it is sold.
    """
    sold = _weekly(sales, last).groupBy("sku").agg(F.min("week").alias("first"), F.map_from_entries(
        F.collect_list(F.struct("week", "units"))).alias("sold"))
    weeks = F.sequence("first", F.lit(last), F.expr("interval 7 days"))
    return sold.select("sku", "first", F.transform(
        weeks, lambda week: F.coalesce(F.col("sold")[week], F.lit(0)).cast("double")).alias("units"))


def faded_mean(units: Column, fading: float) -> Column:
    """The mean of an array in which each value weighs ``fading`` times the next; 0 if it is empty, never negative."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"))
    return F.greatest(F.lit(0.0), F.aggregate(
        units, start, lambda done, value: F.struct((done["sum"] * fading + value).alias("sum"),
                                                   (done["weight"] * fading + 1).alias("weight")),
        lambda done: F.when(done["weight"] > 0, done["sum"] / done["weight"]).otherwise(0.0)))


def _before(units: Column, weeks: int) -> Column:
    """The array without its last weeks."""
    return F.slice(units, 1, F.greatest(F.size(units) - weeks, F.lit(0)))


def _trial_errors(sales: DataFrame, last: dt.date, weeks: int, fading: Sequence[float]) -> list[list[float]]:
    """For each rate the summed squared error over each of the last periods, the newest first.

    Weeks without sales add nothing to a faded sum, so the means come from the weeks with sales alone: a sum for each rate
    and period, and the number of weeks since the first sale.
    """
    periods, ago = range(0, (TRIALS + 1) * weeks, weeks), F.col("ago")
    tried = [(rate, back) for rate in fading for back in periods]

    def faded(rate: float, back: int) -> Column:
        since = ago - (back + weeks)
        return F.sum(F.when(since >= 0, F.col("units") * F.pow(F.lit(rate), since)).otherwise(0.0))

    def mean(at: int, rate: float, back: int) -> Column:
        known = F.col("age") - (back + weeks)
        weight = known if rate == 1 else (1 - F.pow(F.lit(rate), known)) / (1 - rate)
        return F.when(known > 0, F.greatest(F.lit(0.0), F.col(f"s{at}") / weight)).otherwise(0.0)

    def error(at: int, back: int) -> Column:
        return sum((F.when(F.col("age") > week, (F.col(f"u{week}") - F.col(f"m{at}")) ** 2).otherwise(0.0)
                    for week in range(back, back + weeks)), F.lit(0.0))

    sums = _weekly(sales, last).withColumn("ago", F.floor(F.datediff(F.lit(last), "week") / 7)).groupBy("sku").agg(
        (F.max("ago") + 1).alias("age"), *[faded(*trial).alias(f"s{at}") for at, trial in enumerate(tried)],
        *[F.sum(F.when(ago == week, F.col("units")).otherwise(0)).cast("double").alias(f"u{week}")
          for week in range((TRIALS + 1) * weeks)])
    means = sums.select("*", *[mean(at, *trial).alias(f"m{at}") for at, trial in enumerate(tried)])
    errors = means.agg(*[F.sum(error(at, back)).alias(f"e{at}") for at, (_, back) in enumerate(tried)]).first()
    found = [value or 0.0 for value in errors]
    return [found[at:at + len(periods)] for at in range(0, len(found), len(periods))]


def sales_forecast(shipped: DataFrame, weeks: int = 4, fading: Sequence[float] = FADING) -> DataFrame:
    """Per SKU and week: units sold and units expected, for the last full ``weeks`` and as many after them.

    Weeks begin on Monday; a full one ends on or before the latest shipping day.  Lines without SKU or real shipping
    day don't count, and a missing quantity is 0.  Forecasts for the past weeks know only the sales before all of them;
    those for the later weeks, whose units are NULL, know every full week.
    """
    day = compact_date(F.col("DATAISO"))[0]
    sales = shipped.select("sku", day.alias("day"), F.coalesce("qta_spedita", F.lit(0)).alias("units")).filter(
        F.col("sku").isNotNull() & F.col("day").isNotNull())
    # Few different days are written very often, so each is read once.
    days = shipped.filter(F.col("sku").isNotNull()).select(F.substring(trim_all(F.col("DATAISO")), 1, 8).alias("day")).distinct()
    latest = days.agg(F.max(date_parts(F.col("day"))[0])).first()[0] or dt.date(1970, 1, 4)
    last = latest - dt.timedelta(days=(latest.weekday() + 1) % 7 + 6)
    sales = sales.select("sku", F.date_trunc("week", "day").cast("date").alias("week"), "units")
    series, errors = weekly_series(sales, last), _trial_errors(sales, last, weeks, fading)
    past = fading[min(range(len(fading)), key=lambda rate: sum(errors[rate][1:]))]
    later = fading[min(range(len(fading)), key=lambda rate: sum(errors[rate][:-1]))]
    forecasts = series.withColumns({
        "past": faded_mean(_before(F.col("units"), weeks), past), "later": faded_mean(F.col("units"), later)})
    sold = [F.coalesce(F.get("units", F.size("units") - weeks + at), F.lit(0)).cast("bigint") for at in range(weeks)]
    known = [F.struct(F.lit(last + dt.timedelta(weeks=at + 1 - weeks)).alias("week_start"), units.alias("units"),
                      F.col("past").alias("forecast")) for at, units in enumerate(sold)]
    ahead = [F.struct(F.lit(last + dt.timedelta(weeks=at + 1)).alias("week_start"),
                      F.lit(None).cast("bigint").alias("units"), F.col("later").alias("forecast")) for at in range(weeks)]
    return forecasts.select("sku", F.explode(F.array(*known, *ahead)).alias("week")).select("sku", "week.*")
