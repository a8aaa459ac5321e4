"""Stored-table primitives: whole-table replacement and at-most-once batch appends."""

from __future__ import annotations

from pyspark.sql import types as T

from cartwheel.sources import tables
from cartwheel.sources.tables import append_batch_once, read_batches, read_table, replace_table


def test_replace_table_swaps_whole_versions(spark, scratch_dir):
    path = f"{scratch_dir}/gold_example"
    first = replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    before = spark.read.parquet(first.inputFiles()[0].rsplit("/", 1)[0])
    second = replace_table(spark.createDataFrame([(3,)], "x int"), path)
    assert sorted(r.x for r in read_table(spark, path).collect()) == [3]
    assert sorted(r.x for r in second.collect()) == [3]
    # A reader that resolved the old version keeps a complete, unchanged snapshot.
    assert sorted(r.x for r in before.collect()) == [1, 2]


def test_append_batch_once_skips_replays(spark, scratch_dir):
    path = f"{scratch_dir}/bronze_example"
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    assert read_batches(spark, path, schema).count() == 0
    assert append_batch_once(spark.createDataFrame([(1,), (2,)], schema), path, 0)
    assert not append_batch_once(spark.createDataFrame([(1,), (2,)], schema), path, 0)
    assert append_batch_once(spark.createDataFrame([(3,)], schema), path, 1)
    assert sorted(r.x for r in read_batches(spark, path, schema).collect()) == [1, 2, 3]
    assert read_batches(spark, path, schema).columns == ["x"]


def test_read_table_by_catalog_name(spark):
    spark.createDataFrame([(7,)], "x int").createOrReplaceTempView("cartwheel_example_view")
    assert [r.x for r in read_table(spark, "cartwheel_example_view").collect()] == [7]


def test_a_named_table_is_swapped_for_every_session(spark, monkeypatch):
    other, name = spark.newSession(), "cartwheel_example_table"
    assert [r.x for r in replace_table(spark.createDataFrame([(1,)], "x int"), name).collect()] == [1]
    assert [r.x for r in other.table(name).collect()] == [1]
    during, commit = [], tables.write_marker

    def read_before_commit(*args):
        """The new contents are written by now, but not yet in place."""
        during.extend(other.table(name).collect())
        commit(*args)

    monkeypatch.setattr(tables, "write_marker", read_before_commit)
    replace_table(spark.createDataFrame([(2,), (3,)], "x int"), name)
    assert [r.x for r in during] == [1]
    assert sorted(r.x for r in other.table(name).collect()) == [2, 3]
    assert sorted(r.x for r in read_table(other, name).collect()) == [2, 3]
