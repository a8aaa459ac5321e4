"""Streaming deduplication of events by id, keeping the copy from the earliest file.

The ids seen so far are streaming state, kept by key in RocksDB: on local disk
while the query runs, and saved with its checkpoint.  So a micro-batch only
looks up its own ids, however many events are stored.  An id is new if it was
first and last seen in the same micro-batch; only then is its copy appended.
Results are the same however the stream is split and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import SILVER_COLUMNS, clean_events
from cartwheel.session import prepare, setting, storage_root
from cartwheel.sources.raw import read_raw_stream
from cartwheel.sources.tables import append_batch_once, read_batches, run_through
from cartwheel.streaming.silver import checkpoint_path, silver_path

_COLS = list(SILVER_COLUMNS["events"])
_STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def first_copies(stream: DataFrame) -> DataFrame:
    """Per non-NULL event id: a copy from its earliest ``_source_file``, and when it was first and last seen.

    Within a micro-batch the time stands still; a replayed one has its old time.
    """
    payload = F.struct(*[F.col(c) for c in _COLS if c != "event_id"])
    return (stream.filter(F.col("event_id").isNotNull())
            .withColumn("_now", F.current_timestamp())
            .groupBy("event_id")
            .agg(F.min_by(payload, F.col("_source_file")).alias("copy"),
                 F.min("_now").alias("first_seen"), F.max("_now").alias("last_seen")))


def dedup_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append first copies of new event ids from ``stream`` (cleaned events plus ``_source_file``)."""
    schema = stream.select(*_COLS).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("first_seen") == F.col("last_seen")).select("event_id", "copy.*").select(*_COLS)
        if not append_batch_once(fresh, table_path, batch_id):
            run_through(batch)

    with setting(spark, *_STATE_STORE):
        query = (first_copies(stream).writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, table_path, schema)


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw events into a table holding the first delivered copy of each event id."""
    prepare(spark)
    root = storage_root(spark, source_dir, scope="dedup_events")
    stream = clean_events(read_raw_stream(spark, source_dir, "events"), keep=("_source_file",))
    return dedup_stream(spark, stream, silver_path(root, "events_dedup"), checkpoint_path(root, "events_dedup"))
