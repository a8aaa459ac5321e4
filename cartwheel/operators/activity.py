"""User-activity metrics over cleaned events.

Every distinct count is exact.  Aggregations group by (period, user) in their
first, map-side-combined stage, so one very active account (a bot holding a
tenth of all rows) collapses to one row per period before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def active_events(events: DataFrame) -> DataFrame:
    """Events that count as activity: a known user and a parsed time (any event type)."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def _user_days(events: DataFrame) -> DataFrame:
    return active_events(events).select("user_id", F.to_date("event_time").alias("activity_date"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """(activity_date, daily_active_users): distinct users per UTC date."""
    return (_user_days(events).groupBy("activity_date")
            .agg(F.count_distinct("user_id").alias("daily_active_users")))


def weekly_active_users(events: DataFrame, iso_year: bool = False) -> DataFrame:
    """(year, week_number, weekly_active_users) per ISO week.

    By default ``year`` is the calendar year, so the last days of December can
    share week 1 with early January of the same year; ``iso_year=True`` uses
    the ISO week-numbering year instead, one row per ISO week.
    """
    t = F.col("event_time")
    year = (F.expr("extract(YEAROFWEEK FROM event_time)") if iso_year else F.year(t)).cast("int")
    return (active_events(events)
            .groupBy(year.alias("year"), F.weekofyear(t).alias("week_number"))
            .agg(F.count_distinct("user_id").alias("weekly_active_users")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """(year, month, monthly_active_users): distinct users per calendar month."""
    t = F.col("event_time")
    return (active_events(events)
            .groupBy(F.year(t).alias("year"), F.month(t).alias("month"))
            .agg(F.count_distinct("user_id").alias("monthly_active_users")))


def stickiness(events: DataFrame) -> DataFrame:
    """Each date's active users divided by its calendar month's active users."""
    days = _user_days(events).withColumn("month_start", F.trunc("activity_date", "month"))
    dau = days.groupBy("activity_date", "month_start").agg(
        F.count_distinct("user_id").alias("daily_active_users"))
    mau = days.groupBy("month_start").agg(F.count_distinct("user_id").alias("monthly_active_users"))
    return (dau.join(mau, "month_start")
            .select("activity_date", "daily_active_users", "monthly_active_users",
                    (F.col("daily_active_users") / F.col("monthly_active_users")).alias("stickiness")))


def rolling_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users over the ``days`` dates ending on each date that has events.

    Each distinct (user, date) pair is spread over the ``days`` dates whose
    window contains it; the expansion is a fixed factor, never all pairs.
    """
    pairs = _user_days(events).distinct()
    spread = pairs.select(
        "user_id",
        F.explode(F.sequence(F.col("activity_date"),
                             F.date_add(F.col("activity_date"), days - 1))).alias("activity_date"))
    active_dates = pairs.select("activity_date").distinct()
    return (spread.join(active_dates, "activity_date", "left_semi")
            .groupBy("activity_date")
            .agg(F.count_distinct("user_id").alias(f"active_users_{days}d")))


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Per date: active users, those seen for the first time, and returning ones."""
    pairs = _user_days(events)
    active = pairs.groupBy("activity_date").agg(F.count_distinct("user_id").alias("active_users"))
    firsts = (pairs.groupBy("user_id").agg(F.min("activity_date").alias("activity_date"))
              .groupBy("activity_date").agg(F.count(F.lit(1)).alias("new_users")))
    return (active.join(firsts, "activity_date", "left")
            .select("activity_date", "active_users",
                    F.coalesce("new_users", F.lit(0)).alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users")))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events and distinct users per (weekday 1=Monday..7=Sunday, UTC hour)."""
    t = F.col("event_time")
    return (events.filter(t.isNotNull())
            .groupBy((F.weekday(t) + 1).alias("day_of_week"), F.hour(t).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def active_users_by_device(events: DataFrame, users_current: DataFrame) -> DataFrame:
    """Monthly active users split by each user's current device (NULL when unknown)."""
    t = F.col("event_time")
    user_months = (active_events(events)
                   .select("user_id", F.year(t).alias("year"), F.month(t).alias("month"))
                   .distinct())
    devices = users_current.select("user_id", "device")
    return (user_months.join(devices, "user_id", "left")
            .groupBy("year", "month", "device")
            .agg(F.count_distinct("user_id").alias("monthly_active_users")))


def suspected_bots(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users whose event rows exceed ``share`` of all active event rows."""
    per_day = _user_days(events).groupBy("user_id", "activity_date").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("n").alias("max_daily_events"))
    # The total is a scalar subquery: computed once, used as a value.
    total = active_events(events).agg(F.count(F.lit(1))).scalar()
    # Compare in decimal so that a share such as 0.01 is exact at the threshold.
    threshold = total.cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(20,10)")
    return (per_user.filter(F.col("events").cast("decimal(38,0)") > threshold)
            .select("user_id", "events", (F.col("events") / total).alias("event_share"),
                    "active_days", "max_daily_events"))


def folder_date(path: Column) -> Column:
    """The yyyy-MM-dd folder segment of a raw file path, as a date."""
    return F.to_date(F.regexp_extract(path, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2), "yyyy-MM-dd")


def late_event_report(events_with_file: DataFrame) -> DataFrame:
    """Per arrival date: rows, timed rows, rows late by more than a day, largest lag."""
    arrival = folder_date(F.col("_source_file"))
    lag = F.datediff(arrival, F.to_date("event_time"))
    return (events_with_file.select(arrival.alias("arrival_date"), F.col("event_time"), lag.alias("lag"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("event_time").alias("timed_rows"),
                 F.count_if(F.col("lag") > 1).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))
