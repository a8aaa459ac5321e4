"""Tables in parts, of which a batch replaces only those that it touches.

A part is a hash bucket of keys, or a day.  A batch reads the parts that its
rows belong to, merges its rows in, and stores the results in a folder of its
own.  A part's newest folder holds its rows; a batch's folder appears in one
step, and only once.  So the work of a batch follows its parts, not the table,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.tables import append_batch_once, exists, glob

# Hash buckets of a keyed table.  A table keeps its number for life: one task merges one bucket.
BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")


def newest_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder of each part's rows, by part."""
    found: dict[str, tuple[int, str]] = {}
    for folder in glob(spark, f"{path}/batch=*/part=*"):
        batch, part = (name.split("=", 1)[1] for name in folder.rsplit("/", 2)[1:])
        found[part] = max(found.get(part, (-1, "")), (int(batch), folder))
    return {part: folder for part, (_, folder) in found.items()}


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: set[str] | None = None) -> DataFrame:
    """Rows of a table in parts, or of some of its ``parts``; an empty frame if there are none."""
    folders = [folder for part, folder in newest_parts(spark, path).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batch(batch: DataFrame, path: str, part: Column, schema: T.StructType,
                merge: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int) -> bool:
    """Replace the parts that ``batch`` touches by ``merge(their stored rows, batch)``, once per ``batch_id``.

    ``part`` says which part a row belongs to, before and after the merge.  Only
    the touched parts' names reach the driver.  Returns whether it wrote.
    """
    spark = batch.sparkSession
    if exists(spark, f"{path}/batch={batch_id}"):
        return False
    batch = batch.persist()
    try:
        touched = {row[0] for row in batch.select(part).distinct().collect()}
        merged = merge(read_parts(spark, path, schema, touched), batch).select(*schema.names, part.alias("part"))
        return append_batch_once(merged.repartition("part"), path, batch_id, partition_by=["part"])
    finally:
        batch.unpersist()
