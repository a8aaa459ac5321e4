"""Current state and change history of keyed entities.

Files arrive in path order, so "latest" means the row from the greatest
``_source_file``.  ``latest_per_key`` is one map-side-combinable aggregate
(``max_by``), so a key delivered many times never gathers into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.activity import folder_date


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str],
                   order_col: str = "_source_file") -> DataFrame:
    """One row per non-NULL ``key``: the values of its row with the greatest ``order_col``.

    Among rows tied on ``order_col`` any one is taken.  ``order_col`` is kept
    as ``source_file``.
    """
    payload = F.struct(*[F.col(c) for c in columns], F.col(order_col).alias("source_file"))
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(payload, F.col(order_col)).alias("_row"))
            .select(key, "_row.*"))


def users_current(users_with_file: DataFrame) -> DataFrame:
    """Current cleaned profile per user id."""
    return latest_per_key(users_with_file, "user_id", ["email", "signup_date", "city", "device"])


def products_current(products_with_file: DataFrame) -> DataFrame:
    """Current cleaned catalogue entry per product id."""
    return latest_per_key(products_with_file, "product_id", ["product_name", "category", "price"])


def inventory_current(inventory_with_file: DataFrame) -> DataFrame:
    """Latest stock snapshot per product id, dated by its file's folder."""
    latest = latest_per_key(inventory_with_file, "product_id", ["stock_level"])
    return latest.select("product_id", "stock_level",
                         folder_date(F.col("source_file")).alias("snapshot_date"), "source_file")


def change_history(rows_with_file: DataFrame, key: str, values: Sequence[str], keep_file: bool = False) -> DataFrame:
    """Validity intervals of each key's distinct consecutive versions of ``values``.

    Rows follow each other by ``_source_file``, those of one file by their values.
    With ``keep_file``, each version keeps the first file that has it.
    """
    rows = (rows_with_file.filter(F.col(key).isNotNull())
            .select(key, *values, "_source_file").distinct())
    order = Window.partitionBy(key).orderBy("_source_file", *values)
    prev = F.struct(*[F.lag(c).over(order) for c in values])
    first = F.row_number().over(order) == 1
    same = F.struct(*[F.col(c) for c in values]).eqNullSafe(prev)
    starts = (rows.withColumn("_new", first | ~same)
              .filter("_new")
              .select(key, *values, folder_date(F.col("_source_file")).alias("valid_from"),
                      F.col("_source_file")))
    return (starts.withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("is_current", F.lead("_source_file").over(order).isNull())
            .select(key, *values, "valid_from", "valid_to", "is_current", *["_source_file"] * keep_file))


PROFILE = ("email", "signup_date", "city", "device")


def users_history(users_with_file: DataFrame) -> DataFrame:
    """Validity intervals of each user's profile versions."""
    return change_history(users_with_file, "user_id", PROFILE)


def products_history(products_with_file: DataFrame) -> DataFrame:
    """Validity intervals of each product's catalogue entries."""
    return change_history(products_with_file, "product_id", ["product_name", "category", "price"])


def upsert_latest(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge a batch of newer rows into a current table keyed on ``key``.

    Both inputs have the same columns, including ``source_file``.  A key in
    the batch replaces the stored row unless the stored row comes from a later
    file, so replaying a batch leaves the table unchanged.
    """
    cols = current.columns
    merged = current.unionByName(batch.select(*cols))
    payload = F.struct(*[F.col(c) for c in cols if c != key])
    return (merged.groupBy(key)
            .agg(F.max_by(payload, F.col("source_file")).alias("_row"))
            .select(key, "_row.*"))
