"""Funnels, carts and sessions over cleaned events.

Per-session and per-user figures come from map-side-combined aggregations,
so a session or account with a huge share of events never sorts in one task.
Ordered funnels fold a session's events hour by hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.activity import active_events

DEFAULT_STEPS = ("view", "click", "add_to_cart", "purchase")


def _steps_frame(counts: DataFrame, steps: Sequence[str], value: str) -> DataFrame:
    """Turn a one-row frame with columns c1..cN into one row per step."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"),
                 F.coalesce(F.col(f"c{i + 1}"), F.lit(0)).cast("bigint").alias(value))
        for i, s in enumerate(steps)
    ])
    return counts.select(F.inline(rows))


def funnel_reach(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """Distinct users who did each step's event type at least once, in any order."""
    ev = active_events(events)
    counts = ev.agg(*[F.count_distinct(F.when(F.col("event_type") == s, F.col("user_id"))).alias(f"c{i + 1}")
                      for i, s in enumerate(steps)])
    first = F.first("users").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return (_steps_frame(counts, steps, "users")
            .withColumn("share_of_first", F.when(first > 0, F.col("users") / first)))


def _sessions(events: DataFrame) -> DataFrame:
    return active_events(events).filter(F.col("session_id").isNotNull())


def steps_reached(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """How many ``steps`` each session reached in order, each strictly later than the one before: column ``reached``.

    Sessions that reached none may be missing.  A session's events are folded hour by
    hour into a table that says, for each number of steps reached before the
    hour, how many are reached after it.  The session then goes through its
    hours' tables.  So no task holds more than an hour of a session, however
    busy it is: at most one event of each kind per instant.
    """
    numbers = F.array_compact(F.array(*[F.when(F.col("event_type") == s, F.lit(i)) for i, s in enumerate(steps, start=1)]))
    marks = (_sessions(events).filter(F.col("event_type").isin(*steps))
             .select("user_id", "session_id", F.explode(numbers).alias("step"), F.col("event_time").alias("at")))
    never = F.lit(None).cast("timestamp")
    before = F.array(*[F.struct(F.lit(i).alias("reached"), never.alias("at")) for i in range(len(steps))])

    def advance(states: Column, mark: Column) -> Column:
        return F.transform(states, lambda state: F.when(
            (state["reached"] + 1 == mark["step"]) & (state["at"].isNull() | (mark["at"] > state["at"])),
            F.struct(mark["step"].alias("reached"), mark["at"].alias("at"))).otherwise(state))

    hours = (marks.groupBy("user_id", "session_id", F.date_trunc("hour", "at").alias("hour"))
             .agg(F.array_sort(F.collect_set(F.struct("at", "step"))).alias("marks"))
             .select("user_id", "session_id", "hour", F.aggregate("marks", before, advance, lambda s: s["reached"]).alias("after")))
    return (hours.groupBy("user_id", "session_id").agg(F.array_sort(F.collect_list(F.struct("hour", "after"))).alias("hours"))
            .select("user_id", "session_id", F.aggregate(
                "hours", F.lit(0), lambda reached, hour: F.coalesce(F.get(hour["after"], reached), reached)).alias("reached")))


def funnel_conversion(events: DataFrame, steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """Sessions reaching each step strictly after reaching the previous one."""
    counts = steps_reached(events, steps).agg(*[F.count_if(F.col("reached") >= i).alias(f"c{i}") for i in range(1, len(steps) + 1)])
    # One row per step: the rates below run over a handful of rows.
    order = Window.orderBy("step")
    prev = F.lag("sessions").over(order)
    first = F.first("sessions").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (_steps_frame(counts, steps, "sessions")
            .withColumn("step_rate", F.when(prev > 0, F.col("sessions") / prev))
            .withColumn("overall_rate", F.when(first > 0, F.col("sessions") / first)))


def funnel_reach_by_category(events: DataFrame, products_current: DataFrame,
                             steps: Sequence[str] = DEFAULT_STEPS) -> DataFrame:
    """Funnel reach per product category (NULL for unknown or uncategorised products)."""
    cats = products_current.select("product_id", "category")
    # Distinct (user, product, type) first: a best seller's repeated views are one join row per user.
    ev = (active_events(events).select("user_id", "product_id", "event_type").distinct()
          .join(cats, "product_id", "left"))
    counts = ev.groupBy("category").agg(
        *[F.count_distinct(F.when(F.col("event_type") == s, F.col("user_id"))).alias(f"c{i + 1}")
          for i, s in enumerate(steps)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"),
                 F.col(f"c{i + 1}").cast("bigint").alias("users"))
        for i, s in enumerate(steps)
    ])
    return counts.select("category", F.inline(rows))


def daily_purchase_conversion(events: DataFrame) -> DataFrame:
    """Per UTC date: active users, users with a purchase event, and their ratio.

    One aggregation whose first stage groups by (date, user), so a very
    active account collapses before the shuffle.
    """
    day = F.to_date("event_time").alias("activity_date")
    return (active_events(events).groupBy(day)
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("purchasers"))
            .withColumn("conversion_rate", F.col("purchasers") / F.col("active_users")))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per month of a session's first add-to-cart: cart sessions and those never purchased after."""
    t, typ = F.col("event_time"), F.col("event_type")
    per_session = (_sessions(events).groupBy("user_id", "session_id")
                   .agg(F.min(F.when(typ == "add_to_cart", t)).alias("cart_at"),
                        F.max(F.when(typ == "purchase", t)).alias("last_purchase"))
                   .filter(F.col("cart_at").isNotNull()))
    abandoned = F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("cart_at"))
    return (per_session.groupBy(F.year("cart_at").alias("year"), F.month("cart_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("cart_sessions"), F.count_if(abandoned).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user, session): span, events, distinct products, purchase reached."""
    t = F.col("event_time")
    return (_sessions(events).groupBy("user_id", "session_id")
            .agg(F.min(t).alias("first_event_time"), F.max(t).alias("last_event_time"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.max(F.col("event_type") == "purchase").alias("_p"))
            .select("user_id", "session_id", "first_event_time", "last_event_time",
                    (F.unix_timestamp("last_event_time") - F.unix_timestamp("first_event_time"))
                    .cast("bigint").alias("duration_seconds"),
                    "events", "distinct_products",
                    F.coalesce(F.col("_p"), F.lit(False)).alias("reached_purchase")))


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from activity: a new one starts after more than ``gap_minutes`` idle.

    Events are read once and cut into (user, hour) chunks, so no task orders
    more than one user-hour of events.  Each chunk is split into local
    sessions; the local sessions (at most a few per user-hour, so their count
    is bounded by time, not by traffic) are then stitched per user: a local
    session continues the previous one unless it starts more than the gap
    after the previous one ends.  Equal times always share a session.
    """
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    ev = (active_events(events).select("user_id", "event_time")
          .withColumn("_ts", F.unix_micros("event_time"))
          .withColumn("_chunk", F.date_trunc("hour", "event_time")))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("_ts")
    prev = F.lag("_ts").over(in_chunk)
    flagged = ev.withColumn("_new", (prev.isNull() | (F.col("_ts") - prev > gap)).cast("int"))
    local = flagged.withColumn("_local", F.sum("_new").over(in_chunk.rangeBetween(Window.unboundedPreceding, 0)))
    pieces = (local.groupBy("user_id", "_chunk", "_local")
              .agg(F.min("_ts").alias("_start"), F.max("_ts").alias("_end"), F.count(F.lit(1)).alias("events")))
    by_user = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(by_user)
    starts = pieces.withColumn("_opens", (prev_end.isNull() | (F.col("_start") - prev_end > gap)).cast("int"))
    numbered = starts.withColumn(
        "session_number", F.sum("_opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("user_id", "session_number")
            .agg(F.timestamp_micros(F.min("_start")).alias("session_start"),
                 F.timestamp_micros(F.max("_end")).alias("session_end"),
                 F.sum("events").alias("events")))


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Per product: distinct viewers and purchasers, view and purchase rows, conversion."""
    ev = active_events(events).filter(F.col("product_id").isNotNull())
    view, buy = F.col("event_type") == "view", F.col("event_type") == "purchase"
    return (ev.groupBy("product_id")
            .agg(F.count_distinct(F.when(view, F.col("user_id"))).alias("viewers"),
                 F.count_distinct(F.when(buy, F.col("user_id"))).alias("purchasers"),
                 F.count_if(view).alias("view_events"),
                 F.count_if(buy).alias("purchase_events"))
            .withColumn("conversion_rate",
                        F.when(F.col("viewers") > 0, F.col("purchasers") / F.col("viewers"))))
