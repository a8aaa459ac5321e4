"""Demand forecasts per product, by exponential smoothing that is tuned on the recent past.

Sales are summed into periods as long as the forecast, counted back from its
start.  A forecast is the product's mean over its periods, weighted by a
factor for each period further back, times a scale that follows the whole
shop's trend.  Both numbers are those that would have predicted the last
periods of all products best, so only two numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import sales_lines

# Periods that a forecast looks back on, and how many of the last ones are predicted to tune it.
PERIODS, TRIALS = 13, 3
# Weights of a period against the next later one; 0 repeats the last period.
FADES = (0.0, 0.2, 0.4, 0.6, 0.75, 0.9)
SCALES = tuple(s / 10 for s in range(7, 16))


def _smoothed(first: int, fade: float) -> Column:
    """Weighted mean of the periods from number ``first`` on; NULL for a product not sold by then."""
    weights = [fade ** i for i in range(PERIODS)]
    known = F.least(F.lit(PERIODS), F.col("age") - (first - 1))
    units = F.slice("units", first, F.greatest(known, F.lit(0)))
    weighted = F.zip_with(units, F.array(*map(F.lit, weights)), lambda u, w: F.coalesce(u, F.lit(0)) * w)
    return F.when(known > 0, F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)
                  / F.element_at(F.array(*[F.lit(sum(weights[:n])) for n in range(1, PERIODS + 1)]), known))


def demand_forecast(orders: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Units of each product expected to sell in the ``days`` days from ``start``, and those really sold.

    Only completed lines with a price, a quantity above 0, a product and a date
    count.  There is one row per product sold before ``start``; the forecast uses
    no later line, is never negative and may be a fraction.
    """
    lines = sales_lines(orders).filter(F.col("quantity") > 0).dropna(subset=["product_id", "order_date"])
    ago = F.datediff(F.lit(start), F.to_date("order_date"))
    period = F.floor((ago - 1) / days).cast("int") + 1  # the last before the start is 1, the forecast's own 0
    per_period = (lines.groupBy("product_id", F.greatest(period, F.lit(-1)).alias("period"))
                  .agg(F.sum("quantity").alias("units")))
    sums = [F.coalesce(F.sum(F.when(F.col("period") == p, F.col("units"))), F.lit(0)) for p in range(1, PERIODS + TRIALS + 1)]
    history = (per_period.groupBy("product_id")
               .agg(F.max("period").alias("age"), F.array(*sums).alias("units"),
                    F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("units"))), F.lit(0)).alias("actual_units"))
               .filter(F.col("age") >= 1).checkpoint())
    trials = history.select("units", F.inline(F.array(*[
        F.struct(F.lit(t).alias("trial"), F.lit(fade).alias("fade"), _smoothed(t + 1, fade).alias("smoothed"))
        for t in range(1, TRIALS + 1) for fade in FADES])))
    sold = F.element_at("units", F.col("trial"))
    missed = trials.groupBy("fade").agg(*[F.sum(F.abs(sold - scale * F.col("smoothed"))).alias(str(scale)) for scale in SCALES])
    # One row per weight. Without any trial, the last period is repeated.
    best = min(((row[str(scale)] or 0.0, abs(scale - 1), row["fade"], scale) for row in missed.collect() for scale in SCALES),
               default=(0.0, 0.0, FADES[0], 1.0))
    _, _, fade, scale = best
    return history.select("product_id", (scale * _smoothed(1, fade)).alias("forecast_units"), "actual_units")
