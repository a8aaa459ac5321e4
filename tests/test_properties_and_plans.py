"""Laws the reports must obey, and physical-plan checks for the hot paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import activity, quality, sales
from cartwheel.plans import reports


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retention_never_exceeds_the_first_month(spark, mid_dir):
    cells = reports.cohort_retention_rates(spark, mid_dir)
    first = cells.filter("months_since = 0").select("cohort_year", "cohort_month",
                                                     F.col("retained_users").alias("first"))
    later = cells.join(first, ["cohort_year", "cohort_month"])
    assert later.filter(F.col("retained_users") > F.col("first")).count() == 0
    assert cells.filter("months_since = 0 AND retention_rate != 1.0").count() == 0


def test_ordered_funnel_never_rises(spark, mid_dir):
    sessions = [r.sessions for r in reports.funnel_conversion(spark, mid_dir).orderBy("step").collect()]
    assert sessions == sorted(sessions, reverse=True)


def test_quality_report_scans_once(spark, mid_dir):
    report = quality.quality_report(reports.cleaned(spark, mid_dir, "orders"), quality.ORDER_RULES)
    assert _plan(report).count("FileScan parquet") == 1


def test_sales_revenue_is_line_price(spark, mid_dir):
    orders = reports.cleaned(spark, mid_dir, "orders")
    total = sales.sales_kpis(orders).first().total_revenue
    lines = sales.sales_lines(orders).agg(F.sum("price")).first()[0]
    assert total == pytest.approx(lines)
