"""Current-state and history tables kept up to date by streaming upserts.

Tables are kept in hash buckets of their key, and a micro-batch replaces only
the buckets that it touches.  For the current state, a key keeps the row from
its latest file.  For the history, a changed record closes the open version
and adds a new one; closed versions are never touched again.  A replayed batch
leaves all tables unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.activity import folder_date
from cartwheel.operators.cleaning import clean
from cartwheel.operators.current import PROFILE, change_history, latest_per_key, upsert_latest
from cartwheel.session import prepare, storage_root
from cartwheel.sources.parted import bucket_of, merge_batch, read_parts
from cartwheel.sources.raw import read_raw_stream
from cartwheel.sources.tables import append_batch_once, read_batches
from cartwheel.streaming.silver import checkpoint_path, silver_path


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_upserts(spark: SparkSession, stream: DataFrame, key: str, columns: Sequence[str],
                table_path: str, checkpoint: str,
                finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Keep the newest row per ``key`` of ``stream``, which has a column ``_source_file``."""
    schema = stream.select(key, *columns, F.col("_source_file").alias("source_file")).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(latest_per_key(batch, key, columns), table_path, bucket_of(key), schema,
                    lambda stored, newest: upsert_latest(stored, newest, key), batch_id)

    _run(stream, write, checkpoint)
    return finish(read_parts(spark, table_path, schema))


def run_history(spark: SparkSession, stream: DataFrame, key: str, values: Sequence[str], table_path: str,
                checkpoint: str) -> DataFrame:
    """Keep all versions of ``values`` per ``key``, as ``change_history`` gives them.

    A source file must arrive within one micro-batch, and files in path order;
    then the result is the same for any split into batches.  Open versions are
    kept apart from closed ones, which are only ever appended.
    """
    history_schema = change_history(spark.createDataFrame([], stream.schema), key, values, keep_file=True).schema
    open_path, closed_path = f"{table_path}/open", f"{table_path}/closed"
    open_schema = T.StructType([history_schema[c] for c in (key, *values, "_source_file")])

    def write(batch: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []

        def merge(stored: DataFrame, arrived: DataFrame) -> DataFrame:
            # An open version stands for the first row that had it.
            versions = change_history(stored.unionByName(arrived), key, values, keep_file=True).persist()
            held.append(versions)
            append_batch_once(versions.filter(~F.col("is_current")), closed_path, batch_id)
            return versions.filter("is_current")

        merge_batch(batch.select(*open_schema.names).filter(F.col(key).isNotNull()).distinct(), open_path,
                    bucket_of(key), open_schema, merge, batch_id)
        for versions in held:
            versions.unpersist()

    _run(stream, write, checkpoint)
    current = read_parts(spark, open_path, open_schema).select(
        key, *values, folder_date(F.col("_source_file")).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return current.unionByName(read_batches(spark, closed_path, history_schema).drop("_source_file"))


def _current_job(entity: str, key: str, columns: Sequence[str], table: str,
                 finish: Callable[[DataFrame], DataFrame] = lambda df: df):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        prepare(spark)
        root = storage_root(spark, source_dir, scope=table)
        stream = clean(entity, read_raw_stream(spark, source_dir, entity), keep=("_source_file",))
        return run_upserts(spark, stream, key, columns, silver_path(root, table), checkpoint_path(root, table),
                           finish)
    job.__name__ = table
    job.__doc__ = f"Stream raw {entity} rows into {table}, upserting the newest row per {key}."
    return job


users_current = _current_job("users", "user_id", ["email", "signup_date", "city", "device"], "users_current")
products_current = _current_job("products", "product_id", ["product_name", "category", "price"],
                                "products_current")
inventory_current = _current_job(
    "inventory", "product_id", ["stock_level"], "inventory_current",
    finish=lambda df: df.select("product_id", "stock_level",
                                folder_date(F.col("source_file")).alias("snapshot_date"), "source_file"))


def users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw user records into the history of profiles: one validity interval per version."""
    prepare(spark)
    root = storage_root(spark, source_dir, scope="users_history")
    stream = clean("users", read_raw_stream(spark, source_dir, "users"), keep=("_source_file",))
    return run_history(spark, stream, "user_id", PROFILE, silver_path(root, "users_history"), checkpoint_path(root, "users_history"))
