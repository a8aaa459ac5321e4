"""Demand forecasts beat repeating the last period and look at nothing later than their start."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.forecast import demand_forecast
from cartwheel.operators.sales import sales_lines
from cartwheel.plans.inputs import cleaned
from tests.conftest import data_root

START = dt.date(2025, 3, 4)


@pytest.fixture(scope="module")
def orders(spark):
    return cleaned(spark, os.path.join(data_root(), "sf0.01"), "orders")


@pytest.mark.parametrize("start", [START, dt.date(2024, 11, 5)])
def test_error_is_below_that_of_repeating_the_last_period(orders, start):
    lines = sales_lines(orders).filter((F.col("quantity") > 0) & F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    day = F.to_date("order_date")
    units = lambda low, high: {r[0]: r[1] for r in lines.filter(day.between(low, high)).groupBy("product_id").agg(F.sum("quantity")).collect()}
    month = dt.timedelta(days=28)
    one = dt.timedelta(days=1)
    known, last, sold = units(dt.date(1970, 1, 1), start - one), units(start - month, start - one), units(start, start + month - one)
    rows = demand_forecast(orders, start).collect()
    assert {r.product_id for r in rows} == set(known) and len(rows) == len(known)
    assert {r.product_id: r.actual_units for r in rows} == {p: sold.get(p, 0) for p in known}
    assert all(0 <= r.forecast_units < float("inf") for r in rows)
    missed = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert missed <= sum(abs(last.get(p, 0) - sold.get(p, 0)) for p in known)


def test_later_lines_change_no_forecast_and_few_lines_do(spark, orders):
    before = orders.filter(F.to_date("order_date") < F.lit(START))
    forecasts = lambda df: {r.product_id: pytest.approx(r.forecast_units) for r in demand_forecast(df, START).collect()}
    assert forecasts(orders) == {p: f.expected for p, f in forecasts(before).items()}
    assert demand_forecast(orders.limit(0), START).count() == 0
    # One product, sold once on the day before the start.
    line = [("o", "u", "p", 4, 9.0, dt.datetime(2025, 3, 3, 12), "completed")]
    assert [r.product_id for r in demand_forecast(spark.createDataFrame(line, orders.schema), START).collect()] == ["p"]
