"""Data-hygiene reports: dangling references, key duplication, schema drift, file audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.quality import all_pass

# Foreign-key relations checked by the integrity report: (child, column, parent, column).
RELATIONS = (
    ("orders", "user_id", "users", "user_id"),
    ("orders", "product_id", "products", "product_id"),
    ("events", "user_id", "users", "user_id"),
    ("events", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_references(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Per relation: child rows with a value, those matching no parent id, and distinct such values.

    Both sides are reduced to one row per distinct value before the join
    (child values with their row counts), so a value held by a third of the
    child rows is a single join row and the join never multiplies rows.
    """
    parts = []
    for child, ccol, parent, pcol in relations:
        values = (tables[child].select(F.col(ccol).alias("v")).filter(F.col("v").isNotNull())
                  .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
        ids = tables[parent].select(F.col(pcol).alias("v")).filter(F.col("v").isNotNull()).distinct()
        joined = values.join(ids.withColumn("_hit", F.lit(True)), "v", "left")
        dangling = F.col("_hit").isNull()
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling"),
            F.count_if(dangling).alias("dangling_keys"),
        ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "*"))
    return union_all(parts)


def spread(rows: DataFrame) -> DataFrame:
    """The rows with equal ones in one partition, in eight times as many partitions as before.

    Grouping mostly distinct rows where they are read holds a whole file split in
    memory.  After this, a task groups only a fraction of one, however large the input.
    """
    return rows.repartition(8 * rows.rdd.getNumPartitions(), *rows.columns)


def duplicate_keys(raw: DataFrame, table_name: str, key: str, ignore: Sequence[str] = ("_source_file",)) -> DataFrame:
    """Row count, NULL keys, distinct and repeated keys, and fully repeated rows of one table."""
    per_key = spread(raw.select(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    key_stats = per_key.agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("null_keys"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"))
    cols = [c for c in raw.columns if c not in ignore]
    distinct_rows = spread(raw.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.lit(1))).scalar()
    return (key_stats.withColumn("distinct_rows", distinct_rows)
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
                    "distinct_keys", "repeated_keys",
                    (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                    .alias("duplicate_rows")))


def rescued_columns(raw: DataFrame, table_name: str) -> DataFrame:
    """Per rescued column name: rows carrying it and the first and last file it appeared in."""
    # A value that is not a JSON object yields NULL keys and counts under a NULL name;
    # an empty object has no keys and counts nowhere.
    keys = F.array_distinct(F.json_object_keys(F.col("_rescued_data")))
    names = F.coalesce(keys, F.array(F.lit(None).cast("string")))
    return (raw.filter(F.col("_rescued_data").isNotNull())
            .select(F.explode(names).alias("column_name"), "_source_file")
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("_source_file").alias("first_file"),
                 F.max("_source_file").alias("last_file"))
            .select(F.lit(table_name).alias("table_name"), "*"))


def source_file_audit(cleaned_with_file: DataFrame, entity: str, rules: Mapping[str, str]) -> DataFrame:
    """Per raw file: rows, rows failing at least one rule, rows with rescued data."""
    return (cleaned_with_file.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(~all_pass(dict(rules))).alias("failing_rows"),
                 F.count("_rescued_data").alias("rescued_rows"))
            .select(F.lit(entity).alias("entity"), "*"))
