"""Market-basket analysis over completed orders.

A basket is the set of distinct products on one order.  Pairs are formed by
joining a basket's lines with themselves on the order id, so the work per
basket is quadratic in its size; baskets are orders (a handful of lines), not
unbounded groups.  Frequent itemsets of any size use Spark's parallel
FP-growth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import sales_lines


def basket_lines(orders: DataFrame) -> DataFrame:
    """Sales lines with an order id: every such order is a basket, even one without products."""
    return sales_lines(orders).filter(F.col("order_id").isNotNull())


def basket_items(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of sales lines with both ids."""
    return (basket_lines(orders).filter(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def co_purchase_pairs(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    items = basket_items(orders)
    baskets = basket_lines(orders).agg(F.count_distinct("order_id")).scalar()
    per_item = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_with_a"))
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    return (pairs.join(per_item.withColumnRenamed("product_id", "product_a"), "product_a")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") / baskets).alias("support"),
                    (F.col("orders_together") / F.col("_with_a")).alias("confidence_a_to_b")))


def frequent_itemsets(orders: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ``min_support`` of baskets, with its basket count."""
    from pyspark.ml.fpm import FPGrowth
    baskets = basket_lines(orders).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    # Keep sets in at least ``need`` baskets.  FP-growth recomputes its count as
    # ceil(support * n); aiming half a basket below ``need`` keeps that exact.
    need = max(1, math.ceil(min_support * n - 1e-9))
    support = min(1.0, (need - 0.5) / n)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
