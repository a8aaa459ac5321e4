"""Marketing visits and the orders they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.sales import order_totals, sales_lines

UNTRACKED = "untracked"


def placed_orders(orders: DataFrame) -> DataFrame:
    """One row per sold (order_id, user_id): its revenue and its earliest time, ``ordered_at``."""
    lines = sales_lines(orders).dropna(subset=["order_id", "user_id", "order_date"])
    return lines.groupBy("order_id", "user_id").agg(F.sum("price").alias("revenue"), F.min("order_date").alias("ordered_at"))


def touch_counts(placed: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Visits per order and channel from ``days`` days before the order up to its time, both included.

    Returns (order_id, user_id, channel, touches), without zeros.  Orders and
    visits never meet in pairs, which would multiply for an automated account
    that makes many of both.  Instead, whole hours of visits are added up once
    per hour in which an account orders, and single visits are only counted
    within the hours where a window starts and ends.  So the largest sort is one
    account's hour, and totals grow with time, not with traffic.  Orders meet
    only the channels that their own window holds, not all that an account used.

    Visits are dealt to eight times as many tasks as they have file splits, so
    that what a task holds does not grow with the tables.
    """
    tasks = max(1, 8 * visits.rdd.getNumPartitions())
    length = F.expr(f"INTERVAL {days} DAYS")
    order_hour = F.date_trunc("hour", "ordered_at").alias("hour")
    visits = (visits.select("visit_id", "user_id", F.col("visit_time").alias("at"), "channel").dropna(subset=["user_id", "at"])
              .withColumn("hour", F.date_trunc("hour", "at")))
    seen = visits.repartition(tasks, "user_id", "channel", "hour").distinct()

    # Whole hours, from the one where the window starts to the last before the order's own.
    # Periods are longer than windows, so these hours lie in the order's period or the one before.
    period = F.floor(F.unix_seconds("hour") / (86400 * (days + 1)))
    asked = (placed.select("user_id", order_hour).distinct().withColumn("period", F.explode(F.array(period - 1, period)))
             .repartition(tasks, "user_id", "period"))
    totals = (seen.groupBy("user_id", "channel", "hour").agg(F.count("*").alias("touches"))
              .select("user_id", period.alias("period"), F.col("hour").alias("visited"), "channel", "touches"))
    whole = (asked.join(totals, ["user_id", "period"])
             .filter((F.col("visited") >= F.col("hour") - length) & (F.col("visited") < F.col("hour")))
             .groupBy("user_id", "period", "hour", "channel").agg(F.sum("touches").alias("touches")))
    in_whole_hours = placed.select("order_id", "user_id", order_hour).join(whole, ["user_id", "hour"])

    # Less the visits before the window's start in its hour, plus those up to the order in its own hour.
    # Visits have sign 0: at equal times, a window's start comes before them and its end after them.
    start = F.struct((F.col("ordered_at") - length).alias("at"), F.lit(-1).alias("sign"))
    end = F.struct(F.col("ordered_at").alias("at"), F.lit(1).alias("sign"))
    ends = placed.select("order_id", "user_id", F.inline(F.array(start, end))).withColumn("hour", F.date_trunc("hour", "at"))
    channels = visits.select("user_id", "hour", "channel").repartition(tasks, "user_id", "hour").distinct()
    marks = seen.select("user_id", "channel", "hour", "at", F.lit(0).alias("sign")).unionByName(
        ends.join(channels, ["user_id", "hour"]).repartition(tasks, "user_id", "channel", "hour"), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "channel", "hour").orderBy("at", "sign")
    at_ends = marks.withColumn("touches", F.col("sign") * F.count_if(F.col("sign") == 0).over(so_far)).filter(F.col("touches") != 0)

    columns = ["order_id", "user_id", "channel", "touches"]
    return (in_whole_hours.select(columns).unionByName(at_ends.select(columns))
            .groupBy("order_id", "user_id", "channel").agg(F.sum("touches").alias("touches"))
            .filter(F.col("touches") > 0))


def channel_attribution(orders: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Orders and revenue credited to marketing channels, in equal shares to every visit that led to an order.

    An order counts the visits that its buyer made in the ``days`` days up to it;
    one without any goes whole to the channel ``untracked``.  Shares add up to all
    orders and all their revenue.
    """
    placed = placed_orders(orders)
    per_order = (touch_counts(placed, visits, days).groupBy("order_id", "user_id")
                 .agg(F.sum("touches").alias("all_touches"), F.collect_list(F.struct("channel", "touches")).alias("by_channel")))
    none = F.array(F.struct(F.lit(UNTRACKED).alias("channel"), F.lit(0).cast("bigint").alias("touches")))
    credited = placed.join(per_order, ["order_id", "user_id"], "left").select(
        "revenue", "all_touches", F.inline(F.coalesce("by_channel", none)))
    share = F.coalesce(F.col("touches") / F.col("all_touches"), F.lit(1.0))
    return credited.groupBy("channel").agg(
        F.sum("touches").alias("touches"), F.sum(share).alias("attributed_orders"),
        F.sum(share * F.col("revenue")).alias("attributed_revenue"))


def purchase_tracking_audit(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare the purchases that the web tracker reported with the order lines, one row per order id.

    The first outcome that applies: ``unknown_order`` (no such order),
    ``untracked``, ``repeated`` (reported more than once), ``match`` (equal to the
    cent) or ``mismatch``.  ``visits`` holds each tracked row once.
    """
    tracked = (visits.filter(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count("*").alias("reports"), F.sum("order_amount").alias("tracked_amount")))
    joined = order_totals(orders).join(tracked, "order_id", "full")
    reports = F.coalesce("reports", F.lit(0))
    equal = F.round("order_total", 2) == F.round("tracked_amount", 2)
    outcome = (F.when(F.col("has_lines").isNull(), "unknown_order").when(reports == 0, "untracked")
               .when(reports > 1, "repeated").when(equal, "match").otherwise("mismatch"))
    return joined.select("order_id", "order_total", reports.alias("tracked_purchases"), "tracked_amount", outcome.alias("outcome"))
