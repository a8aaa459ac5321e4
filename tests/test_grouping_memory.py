"""Mostly distinct rows are spread over more tasks before they are grouped, so that no task holds a file split."""

from pyspark.sql import functions as F

from cartwheel.operators import attribution, hygiene


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_rows_meet_in_one_of_more_partitions(spark):
    rows = spark.range(0, 600, 1, 3).select((F.col("id") % 200).alias("a"), F.lit(None).cast("string").alias("b"))
    spread = hygiene.spread(rows)
    assert spread.rdd.getNumPartitions() == 24
    places = (spread.withColumn("place", F.spark_partition_id()).groupBy("a", "b")
              .agg(F.count_distinct("place").alias("n"), F.count("*").alias("rows")))
    assert {(r.n, r["rows"]) for r in places.collect()} == {(1, 3)}


def test_duplicate_keys_are_grouped_after_spreading(spark):
    rows = spark.createDataFrame([("1", "x", "f"), ("1", "x", "g"), (None, "y", "f")], "id string, v string, _source_file string")
    report = hygiene.duplicate_keys(rows, "t", "id")
    assert [tuple(r) for r in report.collect()] == [("t", 3, 1, 1, 1, 1)]
    assert plan(report).count("REPARTITION_BY_NUM") >= 2


def test_visits_are_grouped_after_spreading(spark):
    """What a task groups must not grow with the file splits of visits."""
    visits = spark.range(0, 60, 1, 3).selectExpr("string(id) AS visit_id", "string(id % 7) AS user_id", "'email' AS channel",
                                                 "timestamp_seconds(1704067200 + id) AS visit_time")
    placed = spark.range(5).selectExpr("string(id) AS order_id", "string(id) AS user_id", "1.0D AS revenue",
                                       "timestamp_seconds(1704067260) AS ordered_at")
    touches = attribution.touch_counts(placed, visits)
    assert plan(touches).count("24), REPARTITION_BY_NUM") >= 2
    assert sum(r.touches for r in touches.collect()) == sum(i % 7 < 5 for i in range(60))
