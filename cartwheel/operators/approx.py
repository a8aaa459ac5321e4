"""Approximate metrics from mergeable sketches, for very large inputs.

Each is a single aggregation whose partial states merge across tasks:
HyperLogLog++ for distinct users, a quantile summary for order values, and
per-product counters reduced to the top entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.activity import active_events
from cartwheel.operators.sales import sales_lines


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per date (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (active_events(events).groupBy(F.to_date("event_time").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("daily_active_users_approx")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month of an order's first dated line: order count and approximate p50/p90/p99 of order value.

    ``percentile_approx`` has rank error about 1/``accuracy``.
    """
    lines = sales_lines(orders).filter(F.col("order_id").isNotNull())
    per_order = (lines.groupBy("order_id")
                 .agg(F.sum("price").alias("value"), F.min("order_date").alias("first_date"))
                 .filter(F.col("first_date").isNotNull())
                 .withColumn("month", F.trunc(F.to_date("first_date"), "month")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (per_order.groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_viewed_products(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most viewed products with their view counts.

    Counting is one map-side-combined aggregation; the top entries are taken
    with a distributed top-k, so no task sees all products' counters at once.
    """
    views = events.filter((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    return (views.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("views_approx"))
            .orderBy(F.col("views_approx").desc(), F.col("product_id"))
            .limit(top))
