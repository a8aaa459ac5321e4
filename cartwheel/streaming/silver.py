"""Silver layer: stream new source rows through cleaning and rules into silver tables.

Each entity runs as its own streaming query with its own checkpoint.  Every
micro-batch is stored once under its number, so a rerun with no new input
appends nothing, and a batch replayed after a crash is not written twice.
Rule counts are gathered with ``observe`` while rows flow, so validation costs
no extra scan.  They are stored per micro-batch too, before the stream moves
on: whatever moment a run dies at, the next one finds or recounts them.  The
``availableNow`` trigger processes everything present and stops, which suits
scheduled runs; a continuous trigger works the same way.

A silver table can take over columns that only arrived as rescued JSON, see
``promote_column``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import ENTITIES
from cartwheel.operators.cleaning import (
    CLEAN_SQL,
    CLEANERS,
    INSTANT_TEXT_SQL,
    INT_TEXT_SQL,
    SILVER_COLUMNS,
    clean,
    clean_events_int_ids,
)
from cartwheel.operators.quality import (
    EVENT_INT_ID_RULES,
    RULES,
    drop_invalid,
    observe_rules,
    rule_counts,
    split_quarantine,
)
from cartwheel.session import prepare, storage_root
from cartwheel.sources.raw import RESCUE_COLUMN, raw_schema, read_raw_stream
from cartwheel.sources.tables import append_batch_once, list_names, read_batch, read_batches, read_text, write_marker


@dataclass
class RunMetrics:
    """Rule pass counts summed over the micro-batches of one run."""

    rows: int = 0
    passed: dict[str, int] = field(default_factory=dict)
    batches: int = 0

    def failed(self, rule: str) -> int:
        return self.rows - self.passed.get(rule, 0)

    def add(self, counts: dict[str, int]) -> None:
        self.batches += 1
        self.rows += counts["rows"]
        for rule, passed in counts.items():
            if rule != "rows":
                self.passed[rule] = self.passed.get(rule, 0) + passed


def silver_path(root: str, table: str) -> str:
    return f"{root}/silver/{table}"


def checkpoint_path(root: str, table: str) -> str:
    return f"{root}/_checkpoints/{table}"


def run_available(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append everything now available from ``stream`` to a Parquet table, then stop."""
    query = (stream.writeStream.format("parquet")
             .option("path", table_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def new_run() -> str:
    """A name for a run that has none of its own: the time it starts."""
    return dt.datetime.now(dt.timezone.utc).isoformat()


def refresh_silver(spark: SparkSession, entity: str, source: DataFrame, root: str, run: str | None = None) -> RunMetrics:
    """Clean the streaming ``source`` of ``entity`` into its silver table, counting its rules.

    The counts go to the quality history under ``run``.  A run that died is
    repeated under the same name; what it had counted is not counted again.
    """
    prepare(spark)
    run = run or new_run()
    open_run(spark, root, run, [entity])
    return _refresh(spark, entity, source, root, promoted_columns(spark, root, entity), run)


def _refresh(spark: SparkSession, entity: str, source: DataFrame, root: str, promoted: Sequence[str],
             run: str | None) -> RunMetrics:
    """Append new source rows to the silver table with these promoted columns; without ``run``, count nothing."""
    rules, table = RULES[entity], table_name(entity, promoted)
    path, metrics = silver_path(root, table), RunMetrics()

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = Observation()
        rows = observe_rules(clean_with(entity, batch, promoted), rules, counted)
        added = append_batch_once(rows, path, batch_id)
        if run is None:
            return
        # A replayed batch is stored already; its counts may not be.
        counts = counted.get if added else read_batch(spark, path, batch_id).agg(*rule_counts(rules)).first().asDict()
        _record(spark, root, f"{table}-{batch_id}", run, [(entity, r, counts[r], counts["rows"] - counts[r]) for r in rules])
        metrics.add(counts)

    query = (source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(root, table))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return metrics


# --- rescued columns that became real ones -----------------------------------

def clean_with(entity: str, raw: DataFrame, promoted: Sequence[str]) -> DataFrame:
    """Cleaned rows, plus the text that their rescued JSON holds under each of the ``promoted`` names."""
    if not promoted:
        return clean(entity, raw)
    return clean(entity, raw, keep=(RESCUE_COLUMN,)).select(
        "*", F.json_tuple(RESCUE_COLUMN, *promoted).alias(*promoted)).drop(RESCUE_COLUMN)


def table_name(entity: str, promoted: Sequence[str]) -> str:
    """Each set of promoted columns has a stored table of its own."""
    if not promoted:
        return f"silver_{entity}"
    return f"silver_{entity}-{hashlib.sha1(json.dumps(list(promoted)).encode('utf-8')).hexdigest()[:12]}"


def _promotions(root: str, entity: str) -> str:
    return f"{root}/silver/_promoted/{entity}"


def promoted_columns(spark: SparkSession, root: str, entity: str) -> list[str]:
    """Names of the silver table's columns that once were rescued JSON, in the order of their promotion."""
    steps = list_names(spark, _promotions(root, entity))
    return json.loads(read_text(spark, f"{_promotions(root, entity)}/{steps[-1]}")) if steps else []


def promote_column(spark: SparkSession, entity: str, column: str, source: DataFrame, root: str) -> bool:
    """Turn a column that was only rescued as JSON into a text column of the silver table, for all history.

    Silver rows don't keep rescued text, so all rows of the streaming ``source``
    are cleaned anew, into a table beside the present one.  Readers and later
    refreshes change over to it once it is complete; a promotion that died
    goes on where it stopped.  Rule counts stay as they are.  Returns whether
    there was anything to do: a second promotion of a column changes nothing.
    """
    prepare(spark)
    before = promoted_columns(spark, root, entity)
    if column in before:
        return False
    if column.lower() in {c.lower() for c in [*SILVER_COLUMNS[entity], *before]}:
        raise ValueError(f"silver_{entity} has a column {column} already")
    columns = [*before, column]
    _refresh(spark, entity, source, root, columns, run=None)
    write_marker(spark, f"{_promotions(root, entity)}/{len(columns):05d}", json.dumps(columns))
    return True


def silver_schema(spark: SparkSession, entity: str, promoted: Sequence[str] = ()) -> T.StructType:
    """Schema of a silver table, derived from its cleaner over an empty raw frame."""
    return clean_with(entity, spark.createDataFrame([], raw_schema(entity)), promoted).schema


def read_silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The stored silver table of ``entity``, empty before its first refresh."""
    promoted = promoted_columns(spark, root, entity)
    return read_batches(spark, silver_path(root, table_name(entity, promoted)), silver_schema(spark, entity, promoted))


def metrics_frame(spark: SparkSession, results: dict[str, RunMetrics | None]) -> DataFrame:
    """One row per (entity, rule): passed and failed counts of the run (NULL if it failed)."""
    rows = []
    for entity, result in results.items():
        for rule in RULES[entity]:
            if result is None:
                rows.append((entity, rule, None, None))
            else:
                rows.append((entity, rule, result.passed.get(rule, 0), result.failed(rule)))
    return spark.createDataFrame(rows, "entity string, rule string, passed bigint, failed bigint")


def refresh_all(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], root: str,
                entities=ENTITIES, run: str | None = None) -> tuple[dict[str, RunMetrics | None], dict[str, str]]:
    """Refresh each silver table from its own source, as one run of the quality history.

    Entities share no state, so their streaming queries run concurrently; one
    failing entity is reported and does not stop the rest.
    """
    prepare(spark)
    run = run or new_run()
    open_run(spark, root, run, entities)

    def refresh(entity: str):
        try:
            promoted = promoted_columns(spark, root, entity)
            return entity, _refresh(spark, entity, sources[entity](), root, promoted, run), None
        except Exception as exc:
            logging.getLogger(__name__).exception("silver_%s was not refreshed", entity)
            return entity, None, f"{type(exc).__name__}: {exc}"

    results: dict[str, RunMetrics | None] = {}
    errors: dict[str, str] = {}
    with ThreadPoolExecutor(max_workers=max(1, len(entities))) as pool:
        for entity, result, error in pool.map(refresh, list(entities)):
            results[entity] = result
            if error is not None:
                errors[entity] = error
    return results, errors


# --- jobs over a folder of raw tables ---------------------------------------

def _silver_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        root = storage_root(spark, source_dir, scope=f"silver_{entity}")
        refresh_silver(spark, entity, read_raw_stream(spark, source_dir, entity), root)
        return read_silver(spark, root, entity)
    job.__name__ = f"silver_{entity}"
    job.__doc__ = (f"Stream new raw {entity} rows through cleaning into silver_{entity}, "
                   "and return the silver table; its rule counts go to the quality_runs table.")
    return job


silver_events = _silver_job("events")
silver_orders = _silver_job("orders")
silver_users = _silver_job("users")
silver_products = _silver_job("products")
silver_payments = _silver_job("payments")
silver_inventory = _silver_job("inventory")
silver_reviews = _silver_job("reviews")


# --- quality history -----------------------------------------------------------

QUALITY_RUNS_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("entity", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
])


def _record(spark: SparkSession, root: str, key: str, run: str, counts: list[tuple[str, str, int, int]]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(run, now, *c) for c in counts], QUALITY_RUNS_SCHEMA)
    append_batch_once(rows.coalesce(1), silver_path(root, "quality_runs"), key)


def open_run(spark: SparkSession, root: str, run: str, entities: Sequence[str]) -> None:
    """Enter a run in the quality history, with zero counts until its batches are stored."""
    key = hashlib.sha1(json.dumps([run, *entities]).encode("utf-8")).hexdigest()
    _record(spark, root, f"run-{key}", run, [(e, rule, 0, 0) for e in entities for rule in RULES[e]])


def quality_runs(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed counts per run, entity and rule of every silver refresh, to follow data quality over time.

    The counts are those of the rows that the run added; ``run_time`` is when it first started.
    """
    stored = read_batches(spark, silver_path(root, "quality_runs"), QUALITY_RUNS_SCHEMA)
    return stored.groupBy("run", "entity", "rule").agg(
        F.min("run_time").alias("run_time"), F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))


def silver_refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all seven silver tables from the raw tables; store and return the run's rule counts."""
    root = storage_root(spark, source_dir, scope="silver_refresh_all")
    sources = {e: (lambda e=e: read_raw_stream(spark, source_dir, e)) for e in ENTITIES}
    results, _ = refresh_all(spark, sources, root)
    return metrics_frame(spark, results)


def promote_rescued_column(spark: SparkSession, source_dir: str, entity: str = "orders",
                           column: str = "coupon_code") -> DataFrame:
    """Refresh a silver table, give it a real column for one that was only rescued, and return it."""
    root = storage_root(spark, source_dir, scope=f"promoted_{entity}")
    refresh_silver(spark, entity, read_raw_stream(spark, source_dir, entity), root)
    promote_column(spark, entity, column, read_raw_stream(spark, source_dir, entity), root)
    return read_silver(spark, root, entity)


def silver_events_int_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draft events variant: integer ids, raw event type, failing rows dropped."""
    prepare(spark)
    root = storage_root(spark, source_dir, scope="silver_events_int_ids")
    stream = drop_invalid(clean_events_int_ids(read_raw_stream(spark, source_dir, "events")),
                          EVENT_INT_ID_RULES)
    table = "silver_events_int_ids"
    run_available(stream, silver_path(root, table), checkpoint_path(root, table))
    return spark.read.schema(stream.schema).parquet(silver_path(root, table))


def drop_invalid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream cleaned events that pass all six event rules into a validated table."""
    prepare(spark)
    root = storage_root(spark, source_dir, scope="drop_invalid_events")
    stream = drop_invalid(CLEANERS["events"](read_raw_stream(spark, source_dir, "events")), RULES["events"])
    table = "silver_events_valid"
    run_available(stream, silver_path(root, table), checkpoint_path(root, table))
    return spark.read.schema(stream.schema).parquet(silver_path(root, table))


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split streamed orders: valid rows to silver, failing rows (with rule names) to quarantine.

    Both tables are written from one micro-batch, each batch at most once, so
    together they hold every input row exactly once.
    """
    prepare(spark)
    root = storage_root(spark, source_dir, scope="quarantine_orders")
    stream = CLEANERS["orders"](read_raw_stream(spark, source_dir, "orders"))
    valid_path = silver_path(root, "silver_orders")
    quarantine_path = silver_path(root, "quarantine_orders")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, bad = split_quarantine(batch, RULES["orders"])
        append_batch_once(valid, valid_path, batch_id)
        append_batch_once(bad, quarantine_path, batch_id)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint_path(root, "quarantine_orders"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType(stream.schema.fields + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])
    return read_batches(spark, quarantine_path, schema)


# Reference SQL (DuckDB dialect): what each silver table holds after refreshing from the raw tables.


def _silver_sql(entity: str) -> str:
    cols = [c for c in SILVER_COLUMNS[entity] if c != "modified_date"]
    return f"WITH {CLEAN_SQL[entity]} SELECT {', '.join(cols)} FROM clean_{entity}"


PROMOTE_RESCUED_COLUMN_SQL = f"""WITH {CLEAN_SQL['orders']}
SELECT {', '.join(SILVER_COLUMNS['orders'])},
       CASE WHEN json_valid(_rescued_data) THEN json_extract_string(_rescued_data, '$.coupon_code') END AS coupon_code
FROM clean_orders"""

SILVER_EVENTS_SQL = _silver_sql("events")
SILVER_ORDERS_SQL = _silver_sql("orders")
SILVER_USERS_SQL = _silver_sql("users")
SILVER_PRODUCTS_SQL = _silver_sql("products")
SILVER_PAYMENTS_SQL = _silver_sql("payments")
SILVER_REVIEWS_SQL = _silver_sql("reviews")

_EVENT_RULES_SQL = " AND ".join(f"coalesce({p}, false)" for p in RULES["events"].values())
DROP_INVALID_EVENTS_SQL = (f"WITH {CLEAN_SQL['events']} SELECT {', '.join(SILVER_COLUMNS['events'])} "
                           f"FROM clean_events WHERE {_EVENT_RULES_SQL}")

CLEAN_EVENTS_INT_IDS_SQL = f"""clean_events_int_ids AS (
  SELECT {INT_TEXT_SQL.format(c='event_id')} AS event_id, {INT_TEXT_SQL.format(c='user_id')} AS user_id,
         {INT_TEXT_SQL.format(c='product_id')} AS product_id, {INT_TEXT_SQL.format(c='session_id')} AS session_id,
         {INSTANT_TEXT_SQL.format(c='event_time')} AS event_time, event_type
  FROM raw_events)"""

_INT_ID_RULES_SQL = " AND ".join(f"coalesce({p}, false)" for p in EVENT_INT_ID_RULES.values())
SILVER_EVENTS_INT_IDS_SQL = (f"WITH {CLEAN_EVENTS_INT_IDS_SQL} SELECT * FROM clean_events_int_ids "
                             f"WHERE {_INT_ID_RULES_SQL}")

_ORDER_FAILS = ", ".join(
    f"CASE WHEN NOT coalesce({p}, false) THEN '{r}' END" for r, p in sorted(RULES["orders"].items()))
QUARANTINE_ORDERS_SQL = f"""WITH {CLEAN_SQL['orders']},
f AS (SELECT {', '.join(SILVER_COLUMNS['orders'])},
             list_filter([{_ORDER_FAILS}], lambda x: x IS NOT NULL) AS failed_rules FROM clean_orders)
SELECT * FROM f WHERE len(failed_rules) > 0"""
