"""Cleaned and current views of the raw tables, as the jobs consume them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import current as cur
from cartwheel.operators.cleaning import clean
from cartwheel.session import prepare
from cartwheel.sources.raw import read_raw


def cleaned(spark: SparkSession, source_dir: str, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw table of ``entity`` cleaned as its silver table (plus ``keep`` raw columns)."""
    prepare(spark)
    return clean(entity, read_raw(spark, source_dir, entity), keep=keep)


def users_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return cur.users_current(cleaned(spark, source_dir, "users", keep=("_source_file",)))


def products_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return cur.products_current(cleaned(spark, source_dir, "products", keep=("_source_file",)))


def inventory_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return cur.inventory_current(cleaned(spark, source_dir, "inventory", keep=("_source_file",)))
