"""The monthly dashboard: sales, activity, conversion, retention and the best seller side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.activity import active_events
from cartwheel.operators.sales import completed, first_purchase, sales_kpis, sales_lines


def month_of(time: str) -> Column:
    """First day of the calendar month."""
    return F.trunc(time, "month")


def monthly_dashboard(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per month with sales or active users.

    ``purchase_rate`` is the share of active users who purchased in the month.
    ``retained_customers`` bought in the month and in an earlier one.
    ``top_product_id`` has the highest revenue to the cent; of equal ones, the smallest id.
    Each part is summed per month before the parts meet, so the joins have one row a month.
    """
    sales = (sales_kpis(orders, grain="month").filter(F.col("period").isNotNull())
             .select(F.col("period").cast("date").alias("month"), "total_revenue", "total_orders", "average_order_value"))
    activity = (active_events(events).groupBy(month_of("event_time").alias("month"), "user_id")
                .agg(F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("int")).alias("purchased"))
                .groupBy("month").agg(F.count("*").alias("active_users"), F.avg("purchased").alias("purchase_rate")))
    buyers = (completed(orders).filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
              .select("user_id", month_of("order_date").alias("month")).distinct())
    retained = (buyers.join(first_purchase(orders), "user_id").filter(month_of("first_purchase_date") < F.col("month"))
                .groupBy("month").agg(F.count("*").alias("retained_customers")))
    best = F.min(F.struct((-F.round("revenue", 2)).alias("less"), "product_id"))
    top = (sales_lines(orders).filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
           .groupBy(month_of("order_date").alias("month"), "product_id").agg(F.sum("price").alias("revenue"))
           .groupBy("month").agg(best["product_id"].alias("top_product_id")))
    joined = sales.join(activity, "month", "full").join(retained, "month", "left").join(top, "month", "left")
    return joined.select(
        "month", F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"), F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        "average_order_value", F.coalesce("active_users", F.lit(0)).alias("active_users"), "purchase_rate",
        F.coalesce("retained_customers", F.lit(0)).alias("retained_customers"), "top_product_id")
