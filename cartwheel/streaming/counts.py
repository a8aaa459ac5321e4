"""Streaming hourly event counts that keep counting late rows.

A streaming aggregation over one-hour event-time windows runs in update
mode without a watermark, so a row counts in full however late it arrives;
the state holds one counter per (hour, event type), which grows with time,
not with traffic.  Each micro-batch's updated counters replace the stored ones,
which are kept by day, so that a batch only rewrites the days it has events of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.cleaning import clean_events
from cartwheel.session import prepare, storage_root
from cartwheel.sources.parted import merge_batch, read_parts
from cartwheel.sources.raw import read_raw_stream
from cartwheel.sources.tables import run_through
from cartwheel.streaming.silver import checkpoint_path, silver_path

COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()),
])
_KEY = ["window_start", "event_type"]


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Running counts per (one-hour window, event type) of timed events."""
    return (stream.filter(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", "1 hour").alias("w"), F.col("event_type"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events"))


def merge_counts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the counters of updated keys (NULL event type is a key of its own)."""
    cond = [current[k].eqNullSafe(updates[k]) for k in _KEY]
    kept = current.join(updates.select(*_KEY), cond[0] & cond[1], "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def run_hourly_counts(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    day = F.to_date("window_start").cast("string")

    def write(batch: DataFrame, batch_id: int) -> None:
        if not merge_batch(batch, table_path, day, COUNT_SCHEMA, merge_counts, batch_id):
            run_through(batch)

    query = (hourly_counts(stream).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, table_path, COUNT_SCHEMA)


def streaming_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw events into a table of event counts per hour and event type."""
    prepare(spark)
    root = storage_root(spark, source_dir, scope="streaming_hourly_event_counts")
    stream = clean_events(read_raw_stream(spark, source_dir, "events"))
    return run_hourly_counts(spark, stream, silver_path(root, "events_hourly_counts"),
                             checkpoint_path(root, "events_hourly_counts"))
