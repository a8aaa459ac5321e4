"""Exact rank counts without sorting all rows in one task.

``count_below`` gives, for every distinct value, how many rows hold a
strictly smaller value.  Rows are first reduced to (value, count) pairs, so
a value held by a third of all rows becomes one pair.  The distinct values
are then cut into ranges at approximate quantiles (only the few cut points
reach the driver); each range is ordered in its own task, and a running
offset over the handful of ranges makes the counts global and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_cuts(df: DataFrame, columns: list[str], ranges: int = 64) -> dict[str, list[float]]:
    """Approximate quantile cut points of several columns, from one pass over ``df``."""
    if ranges <= 1:
        return {c: [] for c in columns}
    probs = [i / ranges for i in range(1, ranges)]
    found = df.approxQuantile(columns, probs, 1.0 / (4 * ranges))
    return {c: sorted(set(v)) for c, v in zip(columns, found)}


def count_below(df: DataFrame, column: str, ranges: int = 64, cuts: list[float] | None = None) -> DataFrame:
    """(``column``, below, n): for each distinct non-NULL value, rows with a smaller value and rows with it.

    ``cuts`` may be given (see ``range_cuts``) to share one quantile pass
    between several columns; any cut points give exact counts, they only
    balance the work.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if cuts is None:
        cuts = range_cuts(counts, [column], ranges)[column]
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + F.when(F.col(column) > F.lit(cut), 1).otherwise(0)
    ranged = counts.withColumn("_range", bucket)
    before = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("n").over(before), F.lit(0)))
    sizes = ranged.groupBy("_range").agg(F.sum("n").alias("_size"))
    # At most ``ranges`` rows: a running sum over them needs no partitioning.
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
            .select(column, (F.col("_offset") + F.col("_local")).alias("below"), "n"))
