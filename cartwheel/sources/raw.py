"""Raw source tables: one Parquet table per entity, every column text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of each raw entity as the CSV sources deliver them (all text), in order.
RAW_COLUMNS = {
    "events": ("event_id", "user_id", "product_id", "session_id", "event_time", "event_type"),
    "orders": ("order_id", "user_id", "product_id", "quantity", "price", "order_date", "status"),
    "users": ("user_id", "email", "signup_date", "city", "device"),
    "products": ("product_id", "product_name", "category", "price"),
    "payments": ("payment_id", "order_id", "amount", "payment_method", "payment_status"),
    "inventory": ("product_id", "stock_level"),
    "reviews": ("review_id", "user_id", "product_id", "rating"),
    "visits": ("visit_id", "user_id", "visit_time", "channel", "order_id", "order_amount"),
}
RESCUE_COLUMN = "_rescued_data"
SOURCE_FILE_COLUMN = "_source_file"


def raw_schema(entity: str, with_source_file: bool = True) -> T.StructType:
    """Schema of a raw entity table: its columns, the rescue column, the source file."""
    names = list(RAW_COLUMNS[entity]) + [RESCUE_COLUMN]
    if with_source_file:
        names.append(SOURCE_FILE_COLUMN)
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def raw_path(source_dir: str, entity: str) -> str:
    return f"{source_dir.rstrip('/')}/raw_{entity}.parquet"


def read_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Batch scan of the raw table of ``entity`` under ``source_dir``."""
    return spark.read.schema(raw_schema(entity)).parquet(raw_path(source_dir, entity))


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A stream source must name a folder or a glob; a single file is turned into
    a one-file glob by bracketing its last character.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


# File streams forget files older than this; the default of a week would skip backfills.
MAX_FILE_AGE = "36500d"


def read_raw_stream(spark: SparkSession, source_dir: str, entity: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table of ``entity`` as a stream of new files, with a fixed schema."""
    reader = spark.readStream.schema(raw_schema(entity)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(raw_path(source_dir, entity)))
