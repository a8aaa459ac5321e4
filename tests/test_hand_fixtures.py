"""Cleaning, rules and gold figures on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel import ENTITIES
from cartwheel.operators import sales
from cartwheel.plans import reports
from tests.fixtures import write_fixture_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_fixture_tables(spark, str(tmp_path_factory.mktemp("hand")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_every_rule_fails_exactly_once(spark, hand_dir):
    report = reports.quality_report_all(spark, hand_dir).collect()
    assert len(report) == 28
    assert {r.entity for r in report} == set(ENTITIES)
    for r in report:
        assert r.failed == 1, (r.entity, r.rule, r.failed)
        assert r.passed + r.failed == r.row_count


def test_cleaning_details(spark, hand_dir):
    ev = {r.event_id: r for r in reports.cleaned(spark, hand_dir, "events").collect()}
    assert ev["e1"].event_type == "view"
    assert ev[None].event_time is None
    orders = {(r.order_id, r.product_id): r for r in reports.cleaned(spark, hand_dir, "orders").collect()}
    assert orders[("o8", "p2")].quantity == 3
    assert orders[("o9", "p2")].order_date is None
    names = {r.product_id: r.product_name for r in reports.cleaned(spark, hand_dir, "products").collect()}
    assert names["p1"] == "Usb-c Hub" and names["p2"] == "O'neil Mug"
    users = {r.user_id: r for r in reports.cleaned(spark, hand_dir, "users").collect()}
    assert users["u2"].email == "" and users["u3"].signup_date is None
    ratings = {r.review_id: r.rating for r in reports.cleaned(spark, hand_dir, "reviews").collect()}
    assert ratings["r2"] == 5
    stamps = [r.modified_date for r in reports.cleaned(spark, hand_dir, "inventory").collect()]
    assert all(s is not None for s in stamps)


def test_sales_and_funnels(spark, hand_dir):
    kpis = reports.sales_kpis(spark, hand_dir).first()
    assert kpis.total_revenue == pytest.approx(221.0)
    reach = [r.users for r in reports.funnel_reach(spark, hand_dir).orderBy("step").collect()]
    assert reach == [3, 3, 1, 1]
    ordered = [r.sessions for r in reports.funnel_conversion(spark, hand_dir).orderBy("step").collect()]
    assert ordered == [3, 1, 1, 1]


ORDER_LINES = ("order_id string, user_id string, product_id string, quantity int, price double, "
               "order_date timestamp, status string")


def test_sales_cube_has_a_total_when_nothing_was_sold(spark):
    orders = spark.createDataFrame([], ORDER_LINES)
    products = spark.createDataFrame([], "product_id string, category string")
    assert rows(sales.sales_cube_category_month(orders, products)) == [("total", None, None, None, 0)]


def test_catalogue_copies_multiply_sums_but_not_orders(spark):
    day = dt.datetime(2025, 3, 1)
    orders = spark.createDataFrame([("o1", "u", "p", 2, 3.0, day, "completed"), ("o1", "u", "p", None, 5.0, day, "completed"),
                                    ("o2", "u", "lost", 1, 9.0, day, "completed")], ORDER_LINES)
    products = spark.createDataFrame([("p", None, "c"), ("p", None, "c"), ("p", "new name", "c"), ("unsold", "x", "c")],
                                     "product_id string, product_name string, category string")
    assert rows(sales.product_performance(orders, products)) == [
        ("p", "new name", "c", 1, 2, 8.0, 4.0), ("p", None, "c", 1, 4, 16.0, 4.0)]
