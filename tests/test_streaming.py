"""Streaming jobs: exactly-once appends, metrics, and independence from micro-batch splits."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cartwheel import ENTITIES
from cartwheel.operators.cleaning import clean_events
from cartwheel.operators.current import latest_per_key
from cartwheel.plans import reports
from cartwheel.session import storage_root
from cartwheel.sources.raw import read_raw, read_raw_stream
from cartwheel.streaming import counts, dedup, silver, upserts


def fresh_copy(source_dir: str, target: str) -> str:
    """Copy the raw tables to a new folder, so jobs start with empty checkpoints."""
    os.makedirs(target, exist_ok=True)
    for e in ENTITIES:
        shutil.copytree(os.path.join(source_dir, f"raw_{e}.parquet"), os.path.join(target, f"raw_{e}.parquet")) \
            if os.path.isdir(os.path.join(source_dir, f"raw_{e}.parquet")) else \
            shutil.copy(os.path.join(source_dir, f"raw_{e}.parquet"), os.path.join(target, f"raw_{e}.parquet"))
    return target


def split_events(spark, source_dir: str, target: str, parts: int = 3) -> str:
    """Write raw events as several files in file-date order, for multi-batch streams."""
    raw = read_raw(spark, source_dir, "events")
    files = sorted(r[0] for r in raw.select("_source_file").distinct().collect())
    size = -(-len(files) // parts)
    folder = os.path.join(target, "raw_events.parquet")
    os.makedirs(folder)
    for i in range(0, len(files), size):
        staging = os.path.join(target, f"_chunk{i:05d}")
        raw.filter(F.col("_source_file").isin(files[i:i + size])).coalesce(1).write.parquet(staging)
        part = next(f for f in sorted(os.listdir(staging)) if f.endswith(".parquet"))
        shutil.copy(os.path.join(staging, part), os.path.join(folder, f"part-{i:05d}.parquet"))
    return target


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def copied(spark, small_dir, tmp_path_factory):
    return fresh_copy(small_dir, str(tmp_path_factory.mktemp("copy")))


def test_silver_matches_batch_and_rerun_appends_nothing(spark, copied):
    first = silver.silver_orders(spark, copied)
    batch = reports.cleaned(spark, copied, "orders")
    assert multiset(first) == multiset(batch)
    again = silver.silver_orders(spark, copied)
    assert again.count() == batch.count()


def test_refresh_metrics_equal_quality_report(spark, small_dir, tmp_path):
    source = fresh_copy(small_dir, str(tmp_path / "src"))
    # A single-entity job run first keeps its own state and does not consume the refresh's input.
    silver.silver_orders(spark, source)
    metrics = {(r.entity, r.rule): (r.passed, r.failed) for r in silver.silver_refresh_all(spark, source).collect()}
    expected = {(r.entity, r.rule): (r.passed, r.failed) for r in reports.quality_report_all(spark, source).collect()}
    assert metrics == expected
    rerun = silver.silver_refresh_all(spark, source).collect()
    assert {(r.passed, r.failed) for r in rerun} == {(0, 0)}
    runs = silver.quality_runs(spark, storage_root(spark, source, scope="silver_refresh_all"))
    assert runs.select("run_time").distinct().count() == 2 and runs.count() == 56
    for e in ENTITIES:
        root = storage_root(spark, source, scope="silver_refresh_all")
        assert silver.read_silver(spark, root, e).count() == read_raw(spark, source, e).count()


def test_inventory_stamp_is_processing_time(spark, copied):
    rows = silver.silver_inventory(spark, copied).collect()
    assert rows and all(r.modified_date is not None for r in rows)


def test_dedup_same_for_any_split(spark, small_dir, tmp_path):
    one = dedup.dedup_events(spark, fresh_copy(small_dir, str(tmp_path / "one")))
    split_dir = split_events(spark, small_dir, str(tmp_path / "split"))
    stream = clean_events(read_raw_stream(spark, split_dir, "events", max_files_per_trigger=1), keep=("_source_file",))
    root = storage_root(spark, split_dir)
    many = dedup.dedup_stream(spark, stream, f"{root}/dedup", f"{root}/dedup_ck")
    ids = [r.event_id for r in many.collect()]
    assert len(ids) == len(set(ids))
    assert multiset(one) == multiset(many)
    cleaned = clean_events(read_raw(spark, small_dir, "events"), keep=("_source_file",))
    earliest = cleaned.groupBy("event_id").agg(F.min("_source_file").alias("_source_file"))
    candidates = cleaned.join(earliest, ["event_id", "_source_file"]).drop("_source_file")
    assert many.exceptAll(candidates).count() == 0
    assert many.count() == cleaned.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count()


def test_dedup_emits_no_copy_twice_after_a_crash(spark, small_dir, tmp_path, monkeypatch):
    split_dir = split_events(spark, small_dir, str(tmp_path / "split"))
    root = storage_root(spark, split_dir)

    def run():
        stream = clean_events(read_raw_stream(spark, split_dir, "events", max_files_per_trigger=1), keep=("_source_file",))
        return dedup.dedup_stream(spark, stream, f"{root}/dedup", f"{root}/dedup_ck")

    real, dead = dedup.append_batch_once, []

    def dies_in_the_second_batch(df, path, batch_id):
        real(df, path, batch_id)
        if batch_id == 1 and not dead:
            dead.append(batch_id)
            raise RuntimeError("killed")

    monkeypatch.setattr(dedup, "append_batch_once", dies_in_the_second_batch)
    with pytest.raises(Exception):
        run()
    ids = [r.event_id for r in run().collect()]
    expected = read_raw(spark, small_dir, "events").filter("event_id IS NOT NULL").select("event_id").distinct().count()
    assert len(ids) == len(set(ids)) == expected


def test_hourly_counts_go_on_after_a_crash(spark, small_dir, tmp_path, monkeypatch):
    split_dir = split_events(spark, small_dir, str(tmp_path / "split"))
    root = storage_root(spark, split_dir)

    def run():
        stream = clean_events(read_raw_stream(spark, split_dir, "events", max_files_per_trigger=1))
        return counts.run_hourly_counts(spark, stream, f"{root}/hourly", f"{root}/hourly_ck")

    real, dead = counts.merge_batch, []

    def dies_in_the_second_batch(*args):
        stored = real(*args)
        if args[-1] == 1 and not dead:
            dead.append(True)
            raise RuntimeError("killed")
        return stored

    monkeypatch.setattr(counts, "merge_batch", dies_in_the_second_batch)
    with pytest.raises(Exception):
        run()
    timed = clean_events(read_raw(spark, small_dir, "events")).filter("event_time IS NOT NULL").count()
    assert run().agg(F.sum("events")).first()[0] == timed


def test_hourly_counts_same_for_any_split(spark, small_dir, tmp_path):
    one = counts.streaming_hourly_event_counts(spark, fresh_copy(small_dir, str(tmp_path / "one")))
    split_dir = split_events(spark, small_dir, str(tmp_path / "split"))
    stream = clean_events(read_raw_stream(spark, split_dir, "events", max_files_per_trigger=1))
    root = storage_root(spark, split_dir)
    many = counts.run_hourly_counts(spark, stream, f"{root}/hourly", f"{root}/hourly_ck")
    batch = (clean_events(read_raw(spark, small_dir, "events")).filter(F.col("event_time").isNotNull())
             .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type").count()
             .select(F.col("w.start"), F.col("w.end"), "event_type", "count"))
    assert multiset(one) == multiset(batch)
    assert multiset(many) == multiset(batch)


def test_streaming_upsert_equals_latest_rows(spark, copied):
    current = upserts.users_current(spark, copied)
    cleaned = reports.cleaned(spark, copied, "users", keep=("_source_file",))
    batch = latest_per_key(cleaned, "user_id", ["email", "signup_date", "city", "device"])
    assert current.count() == batch.count()
    # Keys whose newest file holds differing copies may keep either copy.
    latest = cleaned.groupBy("user_id").agg(F.max("_source_file").alias("_source_file"))
    ambiguous = (cleaned.join(latest, ["user_id", "_source_file"]).distinct()
                 .groupBy("user_id").count().filter("count > 1").select("user_id"))
    assert (current.join(ambiguous, "user_id", "left_anti")
            .exceptAll(batch.join(ambiguous, "user_id", "left_anti")).count()) == 0
    again = upserts.users_current(spark, copied)
    assert multiset(again) == multiset(current)


def test_quarantine_and_valid_rows_partition_the_input(spark, copied):
    from cartwheel.operators.quality import RULES, all_pass
    quarantine = silver.quarantine_orders(spark, copied)
    cleaned = reports.cleaned(spark, copied, "orders")
    failing = cleaned.filter(~all_pass(RULES["orders"]))
    assert multiset(quarantine.drop("failed_rules")) == multiset(failing)
    assert quarantine.filter(F.size("failed_rules") == 0).count() == 0
    valid = spark.read.parquet(f"{storage_root(spark, copied, scope='quarantine_orders')}/silver/silver_orders")
    assert valid.count() + quarantine.count() == cleaned.count()
