"""Keyed tables fed by streams: the same for any split into batches, and a batch rewrites only what it touches.

The user records are made up for the test.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean
from cartwheel.operators.current import PROFILE, users_history
from cartwheel.sources.parted import newest_parts
from cartwheel.sources.raw import raw_path, raw_schema, read_raw, read_raw_stream
from cartwheel.streaming import upserts


def deliver(spark, folder, rows):
    full = [(user, f"{user}@example.com", "2024-01-01", city, "web", None, f"users/{day}/a.csv") for user, city, day in rows]
    spark.createDataFrame(full, raw_schema("users")).coalesce(1).write.mode("append").parquet(raw_path(folder, "users"))


def stream(spark, folder):
    return clean("users", read_raw_stream(spark, folder, "users"), keep=("_source_file",))


def history(spark, folder):
    return upserts.run_history(spark, stream(spark, folder), "user_id", PROFILE, f"{folder}/history", f"{folder}/checkpoint")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("batches", [1, 4])
def test_history_is_the_same_for_any_split(spark, scratch_dir, batches):
    rng = random.Random(2)
    records = sorted(((rng.choice(["hot", f"u{rng.randrange(30)}", None]), rng.choice(["Rome", "Oslo", None]),
                       f"2024-02-{rng.randrange(1, 17):02d}") for _ in range(300)), key=lambda r: r[2])
    size = 16 // batches
    for first in range(1, 17, size):
        deliver(spark, scratch_dir, [r for r in records if first <= int(r[2][-2:]) < first + size])
        got = history(spark, scratch_dir)
    expected = users_history(clean("users", read_raw(spark, scratch_dir, "users"), keep=("_source_file",)))
    assert got.columns == expected.columns
    assert rows_of(got) == rows_of(expected)
    assert rows_of(history(spark, scratch_dir)) == rows_of(expected)


def test_replayed_batch_closes_no_version_twice(spark, scratch_dir, monkeypatch):
    deliver(spark, scratch_dir, [("a", "Rome", "2024-01-01"), ("b", "Oslo", "2024-01-01")])
    history(spark, scratch_dir)
    deliver(spark, scratch_dir, [("a", "Lima", "2024-01-05")])
    with monkeypatch.context() as patch:
        # Dies when the closed version is stored, but not yet the new open one.
        patch.setattr("cartwheel.sources.parted.append_batch_once", lambda *_, **__: 1 / 0)
        with pytest.raises(Exception):
            history(spark, scratch_dir)
    got = history(spark, scratch_dir).select("user_id", "city", F.col("valid_to").cast("string"), "is_current")
    assert rows_of(got) == [("a", "LIMA", None, True), ("a", "ROME", "2024-01-05", False), ("b", "OSLO", None, True)]


def test_a_batch_rewrites_only_its_buckets(spark, scratch_dir):
    def current():
        return upserts.run_upserts(spark, stream(spark, scratch_dir), "user_id", PROFILE, f"{scratch_dir}/users", f"{scratch_dir}/ck")

    deliver(spark, scratch_dir, [(f"u{i}", "Rome", "2024-01-01") for i in range(500)])
    current()
    before = newest_parts(spark, f"{scratch_dir}/users")
    deliver(spark, scratch_dir, [("u7", "Oslo", "2024-01-02"), ("new", "Lima", "2024-01-02")])
    cities = {r.user_id: r.city for r in current().collect()}
    assert cities == {f"u{i}": "ROME" for i in range(500)} | {"u7": "OSLO", "new": "LIMA"}
    after = newest_parts(spark, f"{scratch_dir}/users")
    assert 1 <= sum(before[part] != folder for part, folder in after.items()) <= 2
    assert all(os.path.exists(folder.removeprefix("file:")) for folder in before.values())
