"""The sales fact table: order lines with the catalogue and customer data of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import CLEAN_SQL
from cartwheel.operators.current import products_history, users_history
from cartwheel.operators.point_in_time import in_force
from cartwheel.plans.inputs import cleaned


def order_lines_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the catalogue entry and customer profile that were in force on its UTC day.

    Changes of later days never alter a line, so past reports stay as they were.
    """
    products = products_history(cleaned(spark, source_dir, "products", keep=("_source_file",)))
    users = users_history(cleaned(spark, source_dir, "users", keep=("_source_file",)))
    lines = cleaned(spark, source_dir, "orders")
    day = F.to_date("order_date")
    listed = ["product_name", "category", "list_price"]
    # Profiles first: lines then take only city and device along to the catalogue, not long product names to the profiles.
    located = in_force(lines, "user_id", day, users, ["city", "device"])
    facts = in_force(located, "product_id", day, products.withColumnRenamed("price", "list_price"), listed)
    return facts.select(*lines.columns, *listed, "city", "device")


def _versions_sql(entity: str, key: str, values: str) -> str:
    """Reference SQL for the last version of each start day: ``key``, ``day`` and ``values``."""
    order = ", ".join(f"{v} NULLS FIRST" for v in ["_source_file", *values.split(", ")])
    return f"""{entity}_rows AS (SELECT DISTINCT {key}, {values}, _source_file FROM clean_{entity} WHERE {key} IS NOT NULL),
{entity}_versions AS (
  SELECT *, CAST(regexp_extract(_source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day
  FROM (SELECT *, row_number() OVER w AS place,
               lag(struct_pack({values})) OVER w IS DISTINCT FROM struct_pack({values}) AS changed
        FROM {entity}_rows WINDOW w AS (PARTITION BY {key} ORDER BY {order}))
  WHERE changed OR place = 1
  QUALIFY row_number() OVER (PARTITION BY {key}, day ORDER BY place DESC) = 1)"""


# Reference SQL (DuckDB dialect), over the raw tables.
ORDER_LINES_POINT_IN_TIME_SQL = f"""WITH {CLEAN_SQL['orders']}, {CLEAN_SQL['users']}, {CLEAN_SQL['products']},
{_versions_sql('products', 'product_id', 'product_name, category, price')},
{_versions_sql('users', 'user_id', 'email, signup_date, city, device')}
SELECT o.order_id, o.user_id, o.product_id, o.quantity, o.price, o.order_date, o.status,
       p.product_name, p.category, p.price AS list_price, u.city, u.device
FROM clean_orders o
ASOF LEFT JOIN products_versions p ON o.product_id = p.product_id AND CAST(o.order_date AS DATE) >= p.day
ASOF LEFT JOIN users_versions u ON o.user_id = u.user_id AND CAST(o.order_date AS DATE) >= u.day"""
