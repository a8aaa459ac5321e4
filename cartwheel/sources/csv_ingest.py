"""Incremental, header-aware CSV ingestion into bronze tables.

A source is a folder of CSV drops (for example ``orders/<yyyy-MM-dd>/*.csv``).
Each run appends the rows of files not seen before and stops:

* A ``binaryFile`` stream over the folder, selecting only the file path,
  lets Spark's checkpoint remember which files were loaded.
* The column list is pinned from the first file's header on the first run
  and stored beside the checkpoint; later runs read it back.
* Within a micro-batch, files are grouped by header and each group is read
  by Spark's CSV reader with that header as an all-text schema, so columns
  bind by name whatever their order in the file.  Columns outside the pinned
  schema go into ``_rescued_data`` as a JSON object; a line with a wrong
  number of fields is kept and its raw text rescued under ``_corrupt_record``.
* Each micro-batch is written with ``append_batch_once``, so a batch replayed
  after a crash is skipped instead of written twice.

Only file paths and header lines reach the driver, and ``max_files_per_trigger``
bounds how many per batch.
"""

from __future__ import annotations

import json
import logging
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import setting
from cartwheel.sources.raw import MAX_FILE_AGE, RESCUE_COLUMN
from cartwheel.sources.tables import (
    hadoop_path,
    append_batch_once,
    exists,
    read_batches,
    read_text,
    write_marker,
)

CORRUPT_COLUMN = "_corrupt_record"
# Marks an unquoted empty field while reading, so a quoted empty field ("")
# stays the empty string and only a truly empty field becomes NULL.
_NULL_MARK = "\u0000"
_SCHEMA_FILE = "_pinned_schema.json"
# Tasks of a distributed listing job.  Spark's own default comes to a task for each
# file, whose report to the driver is many times as long as the file's name.
_LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS = 64
_LOOKUP_FILES = 1000
# Fixed schema of Spark's binaryFile source; only ``path`` is ever selected.
_BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


@dataclass
class IngestResult:
    source: str
    batches: int


def exact_path(path: str) -> str:
    """A pattern that matches only the file with this name, whatever characters it has."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _csv_reader(spark: SparkSession, schema: T.StructType, multiline: bool):
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NULL_MARK)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("multiLine", "true" if multiline else "false"))


def first_line(spark: SparkSession, path: str) -> str:
    """The header line of a CSV file, without a byte-order mark."""
    fs, hpath = hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    line = "" if line is None else str(line)
    return line.lstrip("﻿")


def header_lines(spark: SparkSession, paths: list[str], threads: int = 16) -> list[str]:
    """Header lines of many files, fetched concurrently (one short read per file)."""
    from concurrent.futures import ThreadPoolExecutor
    if len(paths) <= 1:
        return [first_line(spark, p) for p in paths]
    with ThreadPoolExecutor(max_workers=min(threads, len(paths))) as pool:
        return list(pool.map(lambda p: first_line(spark, p), paths))


def parse_header(line: str) -> list[str]:
    """Column names of a header line (quoted names allowed)."""
    import csv
    names = next(csv.reader([line])) if line else []
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name in seen:
            seen[name] += 1
            name = f"{name}_{seen[name]}"
        else:
            seen[name] = 0
        out.append(name)
    return out


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def first_source_file(spark: SparkSession, source: str, suffix: str = ".csv") -> str | None:
    """The first file under ``source`` in path order, listing only the folders on the way to it."""
    fs, hpath = hadoop_path(spark, source)
    if not fs.exists(hpath):
        return None

    def walk(folder) -> str | None:
        entries = sorted(fs.listStatus(folder), key=lambda st: str(st.getPath().getName()))
        for st in entries:
            name = str(st.getPath().getName())
            if name.startswith((".", "_")):
                continue
            if st.isDirectory():
                found = walk(st.getPath())
                if found is not None:
                    return found
            elif name.endswith(suffix):
                return str(st.getPath().toString())
        return None

    return walk(hpath)


def count_source_files(spark: SparkSession, source: str) -> int:
    """Number of CSV files under ``source``, counted by a distributed listing."""
    return (spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
            .load(source).select("path").coalesce(_LISTING_TASKS).count())


def pin_schema(spark: SparkSession, source: str, schema_path: str) -> T.StructType:
    """The source's column list, discovered once from its first file and then reused.

    The schema is stored at ``schema_path`` on first use; later calls read it
    back, whatever later files contain.
    """
    if exists(spark, schema_path):
        return T.StructType.fromJson(json.loads(read_text(spark, schema_path)))
    first = first_source_file(spark, source)
    if first is None:
        raise FileNotFoundError(f"no CSV files under {source} to pin a schema from")
    schema = text_schema(parse_header(first_line(spark, first)))
    try:
        write_marker(spark, schema_path, schema.json())
    except Exception:
        if not exists(spark, schema_path):
            raise
        # Another run pinned it first; use theirs.
        return T.StructType.fromJson(json.loads(read_text(spark, schema_path)))
    return schema


def rescue_json(extra: dict[str, Column]) -> Column:
    """JSON object of the non-NULL values of ``extra`` columns by name, empty text included; NULL when none."""
    if not extra:
        return F.lit(None).cast("string")
    entries = F.array(*[F.struct(F.lit(n).alias("k"), value.alias("v")) for n, value in extra.items()])
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    return F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept)))


def column_at(place: int) -> str:
    return f"field_{place}"


def align_to_schema(df: DataFrame, header: list[str], pinned: T.StructType) -> DataFrame:
    """Bind columns by exact name to the pinned schema and rescue the rest as JSON.

    ``df`` has a column for each header name in order, named by ``column_at``, so
    names that differ only in case stay apart.
    """
    pinned_names = [f.name for f in pinned.fields]
    by_name = {n: F.col(column_at(i)) for i, n in enumerate(header)}
    rescued_cols = {n: c for n, c in by_name.items() if n not in pinned_names} | {CORRUPT_COLUMN: F.col(CORRUPT_COLUMN)}
    cols = [by_name.get(n, F.lit(None).cast("string")) for n in pinned_names]
    return df.select(*[c.alias(n) for c, n in zip(cols, pinned_names)],
                     rescue_json(rescued_cols).alias(RESCUE_COLUMN))


def read_csv_files(spark: SparkSession, paths: list[str], pinned: T.StructType,
                   multiline: bool = True) -> DataFrame:
    """Read CSV files whose headers may differ, aligned by name to ``pinned``."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, line in zip(paths, header_lines(spark, paths)):
        groups.setdefault(tuple(parse_header(line)), []).append(path)
    out_schema = T.StructType(list(pinned.fields) + [T.StructField(RESCUE_COLUMN, T.StringType(), True)])

    def read(header: tuple[str, ...], some: list[str]) -> DataFrame:
        schema = T.StructType(text_schema([column_at(i) for i in range(len(header))]).fields
                              + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
        raw = _csv_reader(spark, schema, multiline).csv([exact_path(p) for p in some])
        return align_to_schema(raw, list(header), pinned)

    # So few files at a time are looked up without a listing job, several lots at once.
    lots = [(header, group[i:i + _LOOKUP_FILES]) for header, group in groups.items() if header
            for i in range(0, len(group), _LOOKUP_FILES)]
    with ThreadPoolExecutor(max_workers=16) as pool:
        parts = list(pool.map(lambda lot: read(*lot), lots))
    if not parts:
        return spark.createDataFrame([], out_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_schema(pinned: T.StructType) -> T.StructType:
    return T.StructType(list(pinned.fields) + [T.StructField(RESCUE_COLUMN, T.StringType(), True)])


_LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def ingest_csv_incremental(spark: SparkSession, source: str, bronze_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = 10000, multiline: bool = True,
                           target_bytes: int = 128 * 1024 * 1024,
                           listing_threshold: int | None = 1024) -> IngestResult:
    """Append the rows of CSV files under ``source`` not loaded before, then stop.

    A backlog is loaded in micro-batches of at most ``max_files_per_trigger``
    files, which bounds the paths and header lines the driver handles at once.

    ``listing_threshold`` is how many paths Spark lists from the driver before
    it starts a distributed listing job; drops arrive as many small day
    folders, where a listing job costs more than it saves.  It applies to this
    run only (None keeps the session's setting).
    """
    with listing_threshold_set(spark, listing_threshold):
        return _ingest(spark, source, bronze_path, checkpoint, max_files_per_trigger, multiline, target_bytes)


@contextmanager
def listing_threshold_set(spark: SparkSession, threshold: int | None):
    """Temporarily set how many paths Spark lists from the driver (None: leave as is), and in few tasks beyond that."""
    if threshold is None:
        yield
        return
    with setting(spark, _LISTING_CONF, str(threshold)), setting(spark, _LISTING_TASKS_CONF, str(_LISTING_TASKS)):
        yield


def _ingest(spark: SparkSession, source: str, bronze_path: str, checkpoint: str,
            max_files_per_trigger: int | None, multiline: bool, target_bytes: int) -> IngestResult:
    pinned = pin_schema(spark, source, f"{checkpoint}/{_SCHEMA_FILE}")
    stats = {"batches": 0}

    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "length").coalesce(_LISTING_TASKS).collect()
        if not files:
            return
        paths = sorted(r.path for r in files)
        # Pack small drops into tasks of about target_bytes, so many tiny
        # files neither spawn one task each nor leave one output file each.
        total = sum(int(r.length or 0) for r in files)
        tasks = max(1, -(-total // target_bytes))
        rows = read_csv_files(spark, paths, pinned, multiline).coalesce(tasks)
        if append_batch_once(rows, bronze_path, batch_id):
            stats["batches"] += 1

    files = (spark.readStream.format("binaryFile")
             .schema(_BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", "*.csv")
             .option("maxFileAge", MAX_FILE_AGE)
             .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (files.load(source).select("path", "length")
             .writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{checkpoint}/stream")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return IngestResult(source=source, batches=stats["batches"])


def read_bronze(spark: SparkSession, bronze_path: str, checkpoint: str) -> DataFrame:
    """The bronze table of a source: every pinned column as text, plus ``_rescued_data``."""
    pinned = T.StructType.fromJson(json.loads(read_text(spark, f"{checkpoint}/{_SCHEMA_FILE}")))
    return read_batches(spark, bronze_path, bronze_schema(pinned))


def pinned_columns(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(ordinal, column_name, data_type) of a source's stored pinned schema."""
    pinned = T.StructType.fromJson(json.loads(read_text(spark, f"{checkpoint}/{_SCHEMA_FILE}")))
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(pinned.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def bronze_paths(root: str, source_name: str) -> tuple[str, str]:
    """(table, checkpoint) folders of a source's bronze table under ``root``."""
    return f"{root}/bronze/{source_name}/data", f"{root}/bronze/{source_name}/checkpoint"


def ingest_sources(spark: SparkSession, raw_root: str, root: str, names: list[str],
                   max_files_per_trigger: int | None = 10000, parallel: int = 8,
                   listing_threshold: int | None = 1024) -> DataFrame:
    """Load each named source folder under ``raw_root`` into its own bronze table.

    Sources share no state, so their streaming loads run concurrently (up to
    ``parallel`` at once); one that fails is reported with NULL counts and
    does not stop the others.  Returns (source, files, row_count) per source.
    """
    def load(name: str) -> tuple:
        table, checkpoint = bronze_paths(root, name)
        source = f"{raw_root.rstrip('/')}/{name}"
        try:
            ingest_csv_incremental(spark, source, table, checkpoint, max_files_per_trigger,
                                   listing_threshold=None)
            count = read_bronze(spark, table, checkpoint).count()
            return name, count_source_files(spark, source), count
        except Exception:
            logging.getLogger(__name__).exception("source %s was not loaded", name)
            return name, None, None

    with listing_threshold_set(spark, listing_threshold):
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
            rows = list(pool.map(load, names))
    return spark.createDataFrame(rows, "source string, files bigint, row_count bigint")
