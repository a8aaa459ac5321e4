"""Tolerant parsers on edge-case text (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.functions import parsing
from cartwheel.functions import parse_instant, parse_order_instant, title_trimmed, to_double, to_int, trim_spaces

INTS = [("2.0", 2), (" 3 ", 3), ("-1", -1), ("5.9", 5), ("+4", 4), ("-0.5", 0), ("0012", 12), ("\t7\t", 7),
        ("1e3", None), ("two", None), ("99999999999", None), ("2147483647", 2147483647), ("", None),
        ("1,000", None), ("4.", 4), (".5", None), (None, None)]
DOUBLES = [("12.34", 12.34), (" 12.34 ", 12.34), ("-1", -1.0), ("0", 0.0), ("N/A", None), ("abc", None),
           ("1,299.00", None), (None, None)]
INSTANTS = [("2024-01-01", dt.datetime(2024, 1, 1)), ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
            ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10)), ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10)),
            ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)), ("2024-1-1", None), ("01/02/2024 10:00", None),
            ("not-a-time", None), ("2024-01-01 10:00", None), ("2024-02-30", None), ("", None), (None, None)]
ORDER_TIMES = [("01-05-2024 10:00:00", dt.datetime(2024, 1, 5, 10)), ("2024-01-05", None),
               ("1-05-2024 10:00:00", None), ("01-05-2024 10:00", None), ("bad", None), ("02-30-2024 10:00:00", None)]


def _evaluate(spark, values, fn, kind):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s").alias("v")).collect()]


@pytest.mark.parametrize("fn,cases", [(to_int, INTS), (to_double, DOUBLES), (parse_instant, INSTANTS),
                                      (parse_order_instant, ORDER_TIMES)])
def test_parsers(spark, fn, cases):
    got = _evaluate(spark, [c[0] for c in cases], fn, None)
    assert got == [c[1] for c in cases]


def test_text_cleaning(spark):
    df = spark.createDataFrame([(" a\t ",), (" usb-c HUB ",), ("o'neil mug",), ("  ",)], "s string")
    rows = df.select(trim_spaces("s").alias("t"), title_trimmed("s").alias("c")).collect()
    assert [r.t for r in rows] == ["a\t", "usb-c HUB", "o'neil mug", ""]
    assert [r.c for r in rows] == ["A\t", "Usb-c Hub", "O'neil Mug", ""]


def test_only_plain_numbers_and_whole_times(spark):
    """Type suffixes, hexadecimal forms, NaN and a line break after a time are not values."""
    numbers = ["12d", "12f", "-0x1p3", "NaN", "Infinity", "1,299.00", "", "1e3", " 12.5 ", "-.5", "7."]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parsing.to_double("t")).collect()]
    assert got == [None] * 7 + [1000.0, 12.5, -0.5, 7.0]
    times = spark.createDataFrame([("2024-01-01\n", "01-02-2024 03:04:05\n")], "a string, b string")
    assert tuple(times.select(parsing.parse_instant("a"), parsing.parse_order_instant("b")).first()) == (None, None)
