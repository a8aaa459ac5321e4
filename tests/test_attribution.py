"""Touches per order equal a plain loop, also for an account that makes a third of all visits and orders.

Visits and orders are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cartwheel.operators.attribution import channel_attribution, touch_counts
from tests.plans import shuffled_rows

START = dt.datetime(2024, 1, 1)
CHANNELS = ["email", "social", None, "untracked"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)

    def users(count):
        return [rng.choice(["robot", f"u{rng.randrange(40)}", f"u{rng.randrange(40)}"]) for _ in range(count)]

    orders = [(f"o{i}", user, "p", 1, float(rng.randrange(1, 9000)) / 100, START + dt.timedelta(hours=rng.randrange(2000)), "completed")
              for i, user in enumerate(users(300))]
    orders += orders[:5] + [("early", "u1", "p", 1, 5.0, START - dt.timedelta(days=90), "completed"), ("o1", None, "p", 1, 5.0, START, "completed")]
    # Whole hours, so that many visits fall exactly on an end of a window.
    visits = [(f"v{i}", user, START + dt.timedelta(hours=rng.randrange(2000)), rng.choice(CHANNELS), None, None)
              for i, user in enumerate(users(2000))]
    visits += visits[:50] + [("v", None, START, "email", None, None), ("w", "u1", None, "email", None, None)]
    return (orders, visits,
            spark.createDataFrame(orders, "order_id string, user_id string, product_id string, quantity int, price double, "
                                          "order_date timestamp, status string"),
            spark.createDataFrame(visits, "visit_id string, user_id string, visit_time timestamp, channel string, "
                                          "order_id string, order_amount double"))


def test_shares_equal_a_plain_loop_and_add_up(tables):
    orders, visits, order_rows, visit_rows = tables
    revenue, when = Counter(), {}
    for order, user, _, _, price, at, _ in orders:
        if user:
            revenue[order, user] += price
            when[order, user] = min(at, when.get((order, user), at))
    touches, shares, money = Counter(), Counter(), Counter()
    for (order, user), at in when.items():
        found = [v[3] for v in set(visits) if v[1] == user and v[2] and at - dt.timedelta(days=30) <= v[2] <= at]
        for channel in found or ["untracked"]:
            touches[channel] += bool(found)
            shares[channel] += 1 / max(len(found), 1)
            money[channel] += revenue[order, user] / max(len(found), 1)
    got = channel_attribution(order_rows, visit_rows).collect()
    assert {r.channel: r.touches for r in got} == dict(touches)
    assert {r.channel: r.attributed_orders for r in got} == pytest.approx(dict(shares))
    assert {r.channel: r.attributed_revenue for r in got} == pytest.approx(dict(money))
    assert sum(r.attributed_orders for r in got) == pytest.approx(len(when))
    assert sum(r.attributed_revenue for r in got) == pytest.approx(sum(revenue.values()))


def test_without_visits_every_order_is_untracked(tables):
    _, _, order_rows, visit_rows = tables
    assert [(r.channel, r.touches) for r in channel_attribution(order_rows, visit_rows.limit(0)).collect()] == [("untracked", 0)]
    assert channel_attribution(order_rows.limit(0), visit_rows).count() == 0


def test_orders_meet_only_channels_of_their_window(spark):
    """Channels that an account used at other times send no rows between tasks for each of its orders."""
    visits = spark.range(200).selectExpr("string(id) AS visit_id", "'u' AS user_id", "timestamp '2023-01-01' AS visit_time", "'c' || id AS channel")
    placed = spark.range(200).selectExpr("string(id) AS order_id", "'u' AS user_id", "timestamp '2024-01-01' AS ordered_at")
    touches = touch_counts(placed, visits)
    assert touches.collect() == []
    assert shuffled_rows(touches) < 5000


def test_windows_end_on_the_second_and_may_cross_any_hour(spark):
    at = dt.datetime(2024, 3, 1, 10, 30)
    month = dt.timedelta(days=30)
    second = dt.timedelta(seconds=1)
    times = [at - month - second, at - month, at - month + second, at - month + dt.timedelta(hours=1), at - dt.timedelta(hours=1), at, at + second]
    visits = spark.createDataFrame([(None, "u", t, None) for t in [*times, at]], "visit_id string, user_id string, visit_time timestamp, channel string")
    placed = spark.createDataFrame([("o", "u", at), ("p", "u", at - month), ("q", "v", at)], "order_id string, user_id string, ordered_at timestamp")
    assert {tuple(r) for r in touch_counts(placed, visits).collect()} == {("o", "u", None, 5), ("p", "u", None, 2)}
