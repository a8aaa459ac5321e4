"""Small hand-made raw tables where each of the 28 quality rules fails on exactly one row.

All values are made up for the tests.  Every raw value is text; None is a
missing field.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cartwheel.sources.raw import raw_schema

FILE = "{entity}/2024-01-01/{entity}-000.csv"

ROWS = {
    "events": [
        ("e1", "u1", "p1", "s1", "2024-01-01 09:00:00", " View "),
        ("e2", "u1", "p1", "s1", "2024-01-01 09:01:00", "CLICK"),
        ("e3", "u1", "p1", "s1", "2024-01-01 09:02:00", "add_to_cart"),
        ("e4", "u1", "p1", "s1", "2024-01-01 09:03:00", "purchase"),
        ("e5", "u2", "p2", "s2", "2024-01-01 10:00:00", "click"),
        ("e6", "u2", "p2", "s2", "2024-01-01 10:05:00", "view"),
        ("e7", "u2", None, "s3", "2024-01-08 00:00:00", "wishlist"),
        ("e8", "u3", "p1", "s4", "2024-12-30 12:00:00", "view"),
        ("e9", "u3", "p1", None, "2025-01-01 12:00:00", "click"),
        ("e10", None, "p1", "s5", "2024-01-02 08:00:00", "view"),
        (None, "u4", "p2", "s6", "not-a-time", "view"),
    ],
    "orders": [
        ("o1", "u1", "p1", "2", "40.00", "01-05-2024 10:00:00", " Completed "),
        ("o1", "u1", "p2", "1", "8.00", "01-05-2024 10:00:00", "completed"),
        ("o2", "u1", "p1", "1", "20.00", "03-02-2024 09:00:00", "COMPLETED"),
        ("o3", "u2", "p1", "-1", "15.00", "01-20-2024 12:00:00", "completed"),
        ("o4", "u2", "p2", "1", "8.00", "02-01-2024 12:00:00", "cancelled"),
        ("o5", "u3", "p3", "1", "5.00", "02-10-2024 08:00:00", "completed"),
        ("o6", "u3", "p9", "1", "99.00", "03-10-2024 08:00:00", "completed"),
        ("o7", "u4", "p2", "1", "0", "02-11-2024 08:00:00", "completed"),
        ("o8", None, "p2", "3.0", "24.00", "02-12-2024 08:00:00", "completed"),
        ("o9", "u5", "p2", "1", "10.00", "2024-02-13", "completed"),
        (None, "u6", None, "1", "7.00", "02-14-2024 08:00:00", "returned"),
    ],
    "products": [
        ("p1", " usb-c HUB ", " Electronics ", "20.00"),
        ("p2", "o'neil mug", "HOME", "8.00"),
        ("p3", "mystery box", None, "0"),
        (None, "orphan", "home", "5.00"),
    ],
    "users": [
        ("u1", " One@Example.COM ", "2023-12-01", " lyon ", "ios"),
        ("u2", "  ", "2023-12-02 08:30:00", "Oslo", " Web"),
        ("u3", None, "12-03-2023", "lima", "android"),
        (None, "four@example.com", "2023-12-04", None, None),
    ],
    "payments": [
        ("y1", "o1", "48.00", " Card ", "SUCCESS"),
        ("y2", "o2", "abc", "wallet", " Failed "),
        (None, None, "15.00", "cash", "anything"),
    ],
    "inventory": [("p1", "0"), ("p2", "-3"), (None, "12")],
    "reviews": [
        ("r1", "u1", "p1", "1"),
        ("r2", "u2", "p1", "5.9"),
        ("r3", "u3", "p2", "6"),
        (None, None, None, "3"),
    ],
}


def write_fixture_tables(spark: SparkSession, folder: str) -> str:
    """Write the hand tables as raw Parquet tables under ``folder``; returns it."""
    for entity, rows in ROWS.items():
        full = [tuple(r) + (None, FILE.format(entity=entity)) for r in rows]
        df = spark.createDataFrame(full, raw_schema(entity))
        df.coalesce(1).write.parquet(os.path.join(folder, f"raw_{entity}.parquet"))
    return folder
