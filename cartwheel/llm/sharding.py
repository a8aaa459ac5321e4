"""Shards by jump consistent hashing: no ring table, and few rows move when shards are added.

All work uses built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartwheel.llm.tables import new_folder, start

# Each shard is numbered in this many parts, so that no task holds a whole shard.
PARTS = 256
# A key jumps about ln(shards) times; more than this many jumps do not happen
# (below 1e-60 for a million shards), and fewer shards allow fewer jumps.
_MOST_JUMPS = 160


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0 to ``shards`` - 1.

    A key's jumps over shard numbers depend on the key alone; its shard is the last one
    below ``shards``.  With one more shard, a key keeps its shard or moves to the new one.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        onward = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), onward.cast("long").alias("next")))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS))), first, jump,
                       lambda state: state["at"].cast("int"))


def sharded(docs: DataFrame, shards: int, key_column: str = "doc_id") -> DataFrame:
    """Add shard (int) and slot (long), the row's place in its shard, gapless from 0.

    The key and the number of shards alone decide the shard; a NULL key is a key like
    any other, and rows with equal keys share a shard.  Columns named shard and slot are replaced.
    """
    docs = docs.drop("shard", "slot").withColumn("shard", jump_shard(F.xxhash64(F.col(key_column)), shards))
    # A heavy key's rows differ in the rest of the row, or are copies in which order has no meaning.
    docs = docs.withColumn("_part", F.pmod(F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in docs.columns]), F.lit(PARTS)))
    sizes = docs.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(F.col(key_column))
    numbered = docs.withColumn("_row", F.row_number().over(within))
    return (numbered.join(starts, ["shard", "_part"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_part", "_row", "_start"))


def write_shards(docs: DataFrame, shards: int, key_column: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Write the documents as Parquet with one sub-folder per shard and return them as read back.

    ``folder`` must not exist yet; by default it is a new one in the shared folder.
    """
    spark = start(docs.sparkSession)
    folder = folder or new_folder(spark, "shards")
    placed = sharded(docs, shards, key_column)
    placed.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)
