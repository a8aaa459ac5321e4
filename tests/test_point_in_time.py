"""Order lines meet the version of their day, also for a best seller with many versions.

Products, versions and lines are made up for the test; the expected values come from a plain loop.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cartwheel.operators.current import change_history
from cartwheel.operators.point_in_time import in_force
from tests.plans import shuffled_rows

START = dt.date(2024, 1, 1)


def test_hot_product_equals_a_plain_loop(spark):
    rng = random.Random(5)
    # Two versions of one day, versions that repeat the one before, and a NULL value among them.
    listed = [("hot" if i % 2 else f"p{i % 9}", rng.choice(["a", "b", None]), START + dt.timedelta(days=rng.randrange(60)), i % 3)
              for i in range(200)]
    files = [(p, name, f"products/{day}/products-{n:03d}.csv") for p, name, day, n in listed]
    history = change_history(spark.createDataFrame(files, "product_id string, name string, _source_file string"),
                             "product_id", ["name"])
    lines = [(i, rng.choice(["hot"] * 6 + [f"p{i % 12}", None]),
              rng.choice([None, *[START + dt.timedelta(days=d) for d in range(-5, 70)]])) for i in range(3000)]
    rows = spark.createDataFrame(lines, "line int, product_id string, day date")
    got = {r.line: r.name for r in in_force(rows, "product_id", F.col("day"), history, ["name"]).collect()}

    def expected(product, day):
        started = [(file, name is not None, name) for p, name, file in files
                   if p == product and day is not None and dt.date.fromisoformat(file.split("/")[1]) <= day]
        return max(started)[2] if started else None

    assert len(got) == len(lines)
    assert got == {i: expected(product, day) for i, product, day in lines}


def test_later_changes_leave_lines_alone_and_empty_history_gives_null(spark):
    rows = spark.createDataFrame([(1, "p", START)], "line int, product_id string, day date")
    kinds = "product_id string, name string, _source_file string"
    before = [("p", "old", f"products/{START}/a.csv")]
    later = [*before, ("p", "new", f"products/{START + dt.timedelta(days=1)}/a.csv")]
    for files, name in ((before, "old"), (later, "old"), ([], None)):
        history = change_history(spark.createDataFrame(files, kinds), "product_id", ["name"])
        assert [tuple(r) for r in in_force(rows, "product_id", F.col("day"), history, ["name"]).collect()] == [(1, "p", START, name)]


def test_days_of_a_key_are_sent_to_its_versions_once(spark):
    """Per line day, only the line itself and the version found for it are moved between tasks."""
    history = change_history(spark.createDataFrame([("p", "old", "products/2023-01-01/a.csv")], "product_id string, name string, _source_file string"),
                             "product_id", ["name"])
    rows = spark.range(0, 500, 1, 4).selectExpr("'p' AS product_id", "date_add(date '2024-01-01', int(id)) AS day")
    found = in_force(rows, "product_id", F.col("day"), history, ["name"])
    assert {r.name for r in found.collect()} == {"old"}
    assert shuffled_rows(found) < 1100
