"""Cleaning projections that turn raw text rows into typed silver rows.

Each cleaner keeps every row (nothing is filtered or deduplicated), keeps
the id columns as exact text, drops the rescue and lineage columns, and works
the same on batch and streaming DataFrames.  Pass ``keep=`` to carry extra
raw columns through (for example ``_source_file`` for audits).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import (
    lower_trimmed,
    parse_instant,
    parse_order_instant,
    title_trimmed,
    to_double,
    to_int,
    upper_trimmed,
)

# Output columns of each silver entity, in order.
SILVER_COLUMNS = {
    "events": ("event_id", "user_id", "product_id", "session_id", "event_time", "event_type"),
    "orders": ("order_id", "user_id", "product_id", "quantity", "price", "order_date", "status"),
    "users": ("user_id", "email", "signup_date", "city", "device"),
    "products": ("product_id", "product_name", "category", "price"),
    "payments": ("payment_id", "order_id", "amount", "payment_method", "payment_status"),
    "inventory": ("product_id", "stock_level", "modified_date"),
    "reviews": ("review_id", "user_id", "product_id", "rating"),
}


def _project(df: DataFrame, exprs: dict[str, Column], keep: Iterable[str]) -> DataFrame:
    kept = [F.col(c) for c in keep if c not in exprs]
    return df.select(*[e.alias(name) for name, e in exprs.items()], *kept)


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def clean_events(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Ids as text, ``event_time`` parsed as UTC, ``event_type`` trimmed and lower-cased."""
    return _project(df, {
        "event_id": _text("event_id"),
        "user_id": _text("user_id"),
        "product_id": _text("product_id"),
        "session_id": _text("session_id"),
        "event_time": parse_instant("event_time"),
        "event_type": lower_trimmed("event_type"),
    }, keep)


def clean_events_int_ids(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Draft events variant: the four ids as integers and ``event_type`` left raw."""
    return _project(df, {
        "event_id": to_int("event_id"),
        "user_id": to_int("user_id"),
        "product_id": to_int("product_id"),
        "session_id": to_int("session_id"),
        "event_time": parse_instant("event_time"),
        "event_type": F.col("event_type"),
    }, keep)


def clean_orders(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Quantity as int, line price as double, strict month-first order date, lower-case status."""
    return _project(df, {
        "order_id": _text("order_id"),
        "user_id": _text("user_id"),
        "product_id": _text("product_id"),
        "quantity": to_int("quantity"),
        "price": to_double("price"),
        "order_date": parse_order_instant("order_date"),
        "status": lower_trimmed("status"),
    }, keep)


def clean_users(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Lower-case email (blank stays ''), ISO signup date, upper-case city and device."""
    return _project(df, {
        "user_id": _text("user_id"),
        "email": lower_trimmed("email"),
        "signup_date": parse_instant("signup_date"),
        "city": upper_trimmed("city"),
        "device": upper_trimmed("device"),
    }, keep)


def clean_products(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Title-case name, lower-case category (empty stays ''), list price as double."""
    return _project(df, {
        "product_id": _text("product_id"),
        "product_name": title_trimmed("product_name"),
        "category": lower_trimmed("category"),
        "price": to_double("price"),
    }, keep)


def clean_payments(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Amount as double, lower-case method and status."""
    return _project(df, {
        "payment_id": _text("payment_id"),
        "order_id": _text("order_id"),
        "amount": to_double("amount"),
        "payment_method": lower_trimmed("payment_method"),
        "payment_status": lower_trimmed("payment_status"),
    }, keep)


def clean_inventory(df: DataFrame, keep: Iterable[str] = (), now: Column | None = None) -> DataFrame:
    """Stock level as int; ``modified_date`` stamped with processing time (or ``now``)."""
    return _project(df, {
        "product_id": _text("product_id"),
        "stock_level": to_int("stock_level"),
        "modified_date": now if now is not None else F.current_timestamp(),
    }, keep)


def clean_reviews(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rating as int (a plain fraction truncates: '5.9' gives 5)."""
    return _project(df, {
        "review_id": _text("review_id"),
        "user_id": _text("user_id"),
        "product_id": _text("product_id"),
        "rating": to_int("rating"),
    }, keep)


def clean_visits(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Visit time parsed as UTC, lower-case channel, tracked order amount as double."""
    return _project(df, {
        "visit_id": _text("visit_id"),
        "user_id": _text("user_id"),
        "visit_time": parse_instant("visit_time"),
        "channel": lower_trimmed("channel"),
        "order_id": _text("order_id"),
        "order_amount": to_double("order_amount"),
    }, keep)


CLEANERS = {
    "events": clean_events,
    "orders": clean_orders,
    "users": clean_users,
    "products": clean_products,
    "payments": clean_payments,
    "inventory": clean_inventory,
    "reviews": clean_reviews,
    "visits": clean_visits,
}


def clean(entity: str, df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Clean ``df`` as the silver table of ``entity``."""
    return CLEANERS[entity](df, keep=keep)


# Reference SQL (DuckDB dialect) for the same cleaning, as common table
# expressions over the raw tables; reports' reference SQL builds on these.
INSTANT_TEXT_SQL = """CASE
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')
        THEN try_strptime(rtrim({c}, 'Z'), '%Y-%m-%dT%H:%M:%S')
    END"""
INT_TEXT_SQL = """CASE
      WHEN regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                             '[+-]?[0-9]+([.][0-9]*)?')
      THEN TRY_CAST(regexp_extract(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                                   '^[+-]?[0-9]+') AS INTEGER)
    END"""
TITLE_TEXT_SQL = ("array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '), "
               "lambda w: upper(w[1:1]) || w[2:]), ' ')")

CLEAN_EVENTS_SQL = f"""clean_events AS (
  SELECT event_id, user_id, product_id, session_id,
    {INSTANT_TEXT_SQL.format(c='event_time')} AS event_time,
    lower(trim(event_type, ' ')) AS event_type, _rescued_data, _source_file
  FROM raw_events)"""

CLEAN_ORDERS_SQL = f"""clean_orders AS (
  SELECT order_id, user_id, product_id,
    {INT_TEXT_SQL.format(c='quantity')} AS quantity,
    TRY_CAST(trim(price, ' ' || chr(9)) AS DOUBLE) AS price,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(order_date, '%m-%d-%Y %H:%M:%S') END AS order_date,
    lower(trim(status, ' ')) AS status, _rescued_data, _source_file
  FROM raw_orders)"""

CLEAN_USERS_SQL = f"""clean_users AS (
  SELECT user_id, lower(trim(email, ' ')) AS email,
    {INSTANT_TEXT_SQL.format(c='signup_date')} AS signup_date,
    upper(trim(city, ' ')) AS city, upper(trim(device, ' ')) AS device, _rescued_data, _source_file
  FROM raw_users)"""

CLEAN_PRODUCTS_SQL = f"""clean_products AS (
  SELECT product_id, {TITLE_TEXT_SQL.format(c='product_name')} AS product_name,
    lower(trim(category, ' ')) AS category,
    TRY_CAST(trim(price, ' ' || chr(9)) AS DOUBLE) AS price, _rescued_data, _source_file
  FROM raw_products)"""

CLEAN_PAYMENTS_SQL = """clean_payments AS (
  SELECT payment_id, order_id, TRY_CAST(trim(amount, ' ' || chr(9)) AS DOUBLE) AS amount,
    lower(trim(payment_method, ' ')) AS payment_method,
    lower(trim(payment_status, ' ')) AS payment_status, _rescued_data, _source_file
  FROM raw_payments)"""

CLEAN_INVENTORY_SQL = f"""clean_inventory AS (
  SELECT product_id, {INT_TEXT_SQL.format(c='stock_level')} AS stock_level, _rescued_data, _source_file
  FROM raw_inventory)"""

CLEAN_REVIEWS_SQL = f"""clean_reviews AS (
  SELECT review_id, user_id, product_id, {INT_TEXT_SQL.format(c='rating')} AS rating,
    _rescued_data, _source_file
  FROM raw_reviews)"""

CLEAN_VISITS_SQL = f"""clean_visits AS (
  SELECT visit_id, user_id, {INSTANT_TEXT_SQL.format(c='visit_time')} AS visit_time,
    lower(trim(channel, ' ')) AS channel, order_id, TRY_CAST(trim(order_amount, ' ' || chr(9)) AS DOUBLE) AS order_amount,
    _rescued_data, _source_file
  FROM raw_visits)"""

CLEAN_SQL = {
    "events": CLEAN_EVENTS_SQL,
    "orders": CLEAN_ORDERS_SQL,
    "users": CLEAN_USERS_SQL,
    "products": CLEAN_PRODUCTS_SQL,
    "payments": CLEAN_PAYMENTS_SQL,
    "inventory": CLEAN_INVENTORY_SQL,
    "reviews": CLEAN_REVIEWS_SQL,
    "visits": CLEAN_VISITS_SQL,
}
