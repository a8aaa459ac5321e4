"""As-of joins: rows meet the version of a keyed record that was in force on their day.

Versions are looked up for the distinct (key, day) pairs of the rows, not for
the rows: a best seller has at most one pair a day, so finding its versions
takes work that grows with time, not with sales.  The rows then meet their
pair in a plain equality join, which spreads a best seller over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, key: str, day: Column, history: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add ``values`` of the version of ``key`` that was in force on ``day``, the last one started by then.

    ``history`` has the columns ``key``, ``valid_from``, ``valid_to`` and
    ``values``, as ``change_history`` gives them; a version that ends on the day
    it starts is never in force.  The values are NULL where no version had
    started yet, or the key or day is NULL.  Every row of ``rows`` stays once.
    """
    # A set of days per key meets the key's versions after one exchange; distinct pairs would take two.
    asked = (rows.select(F.col(key).alias("_key"), day.alias("_day")).filter(F.col("_key").isNotNull() & F.col("_day").isNotNull())
             .groupBy("_key").agg(F.collect_set("_day").alias("_days")).select("_key", F.explode("_days").alias("_day")))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    started = (history.filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull() & lasting)
               .select(F.col(key).alias("_key"), F.col("valid_from").alias("_day"), F.struct(*values).alias("_version")))
    timeline = started.unionByName(asked, allowMissingColumns=True).withColumn("_asked", F.col("_version").isNull())
    so_far = Window.partitionBy("_key").orderBy("_day", "_asked")
    found = (timeline.select("_key", "_day", "_asked", F.last("_version", ignorenulls=True).over(so_far).alias("_version"))
             .filter(F.col("_asked") & F.col("_version").isNotNull()).drop("_asked"))
    return (rows.join(found, (rows[key] == found["_key"]) & (day == found["_day"]), "left")
            .select(*[rows[c] for c in rows.columns], *[F.col(f"_version.{v}").alias(v) for v in values]))
