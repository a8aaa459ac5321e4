"""CSV loading: old files, quoted line breaks, headers that differ in case, failed renames."""

import os
import time

import pytest

from cartwheel.sources import csv_ingest, tables


def load(spark, folder):
    paths = f"{folder}/table", f"{folder}/checkpoint"
    csv_ingest.ingest_csv_incremental(spark, f"{folder}/in", *paths)
    return sorted(csv_ingest.read_bronze(spark, *paths).collect(), key=str)


def put(folder, name, text, days_old=0):
    os.makedirs(f"{folder}/in", exist_ok=True)
    with open(f"{folder}/in/{name}", "w", newline="") as file:
        file.write(text)
    when = time.time() - days_old * 86400
    os.utime(f"{folder}/in/{name}", (when, when))


def test_old_files_and_exact_text(spark, scratch_dir):
    put(scratch_dir, "a.csv", "id,city\n1,x\n")
    assert [tuple(r) for r in load(spark, scratch_dir)] == [("1", "x", None)]
    put(scratch_dir, "b.csv", 'City,id,city\nY,2,"two\nlines"\n', days_old=30)
    assert [tuple(r) for r in load(spark, scratch_dir)] == [("1", "x", None), ("2", "two\nlines", '{"City":"Y"}')]
    assert len(load(spark, scratch_dir)) == 2


def test_failed_rename_loses_nothing(spark, scratch_dir, monkeypatch):
    put(scratch_dir, "a.csv", "id\n1\n2\n")
    with monkeypatch.context() as patch:
        patch.setattr(tables, "rename", lambda *_: False)
        with pytest.raises(Exception):
            load(spark, scratch_dir)
    assert [r.id for r in load(spark, scratch_dir)] == ["1", "2"]


def test_empty_text_is_rescued_and_missing_text_is_not(spark, scratch_dir):
    put(scratch_dir, "a.csv", "id\n1\n")
    put(scratch_dir, "b.csv", 'id,note,site\n2,"",\n3,,\n')
    assert [tuple(r) for r in load(spark, scratch_dir)] == [("1", None), ("2", '{"note":""}'), ("3", None)]


def test_names_with_pattern_characters_load_their_own_file(spark, scratch_dir):
    names = ["b[1].csv", "b1.csv", "c{x,y}.csv", "d*.csv", "d1.csv", "e?.csv", "f\\g.csv", "100% h.csv"]
    put(scratch_dir, "a.csv", "id\nfirst\n")
    for name in names:
        put(scratch_dir, name, f"id\n{name.removesuffix('.csv')}\n".replace("c{x,y}", "c"))
    expected = sorted(["first", *(n.removesuffix(".csv").replace("c{x,y}", "c") for n in names)])
    assert sorted(r.id for r in load(spark, scratch_dir)) == expected
    assert len(load(spark, scratch_dir)) == len(expected)


def test_many_files_are_listed_in_few_tasks(spark, scratch_dir):
    for n in range(150):
        put(scratch_dir, f"{n:03d}.csv", f"id\n{n}\n")
    paths = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    with csv_ingest.listing_threshold_set(spark, 20):
        assert spark.read.text([f"{scratch_dir}/in/{n:03d}.csv" for n in range(150)]).count() == 300
    jobs = [tracker.getJobInfo(j) for j in set(tracker.getJobIdsForGroup(None)) - before]
    tasks = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds if tracker.getStageInfo(s)]
    assert jobs and max(tasks) < 150
    csv_ingest.ingest_csv_incremental(spark, f"{scratch_dir}/in", *paths)
    assert csv_ingest.read_bronze(spark, *paths).count() == 150


def test_files_of_a_batch_are_looked_up_without_a_job(spark, scratch_dir):
    for n in range(50):
        put(scratch_dir, f"{n:03d}.csv", f"id\n{n}\n")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    with csv_ingest.listing_threshold_set(spark, 20), pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_ingest, "_LOOKUP_FILES", 15)
        rows = csv_ingest.read_csv_files(spark, [f"{scratch_dir}/in/{n:03d}.csv" for n in range(50)],
                                         csv_ingest.text_schema(["id"]))
    assert len(tracker.getJobIdsForGroup(None)) == before
    assert sorted(r.id for r in rows.collect()) == sorted(str(n) for n in range(50))
