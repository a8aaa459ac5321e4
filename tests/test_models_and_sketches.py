"""Sketches within their error bounds; models meeting their acceptance conditions."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.sales import sales_lines
from cartwheel.plans import reports


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_daily_active_users_within_five_percent(spark, small_dir):
    approx = {r.activity_date: r.daily_active_users_approx
              for r in reports.approx_daily_active_users(spark, small_dir).collect()}
    exact = {r.activity_date: r.daily_active_users
             for r in reports.activity.daily_active_users(reports.cleaned(spark, small_dir, "events")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def _exact_quantile(values, q):
    ordered = sorted(values)
    need = math.ceil(q * len(ordered) - 1e-12)
    return ordered[max(need, 1) - 1]


def test_order_value_quantiles_within_rank_error(spark, mid_dir):
    lines = sales_lines(reports.cleaned(spark, mid_dir, "orders")).filter(F.col("order_id").isNotNull())
    orders = (lines.groupBy("order_id").agg(F.sum("price").alias("v"), F.min("order_date").alias("d"))
              .filter(F.col("d").isNotNull()).withColumn("m", F.trunc(F.to_date("d"), "month")).collect())
    by_month: dict = {}
    for r in orders:
        by_month.setdefault(r.m, []).append(r.v)
    result = reports.approx_order_value_quantiles(spark, mid_dir).collect()
    assert {r.month for r in result} == set(by_month)
    for r in result:
        vals = by_month[r.month]
        assert r.orders == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = _exact_quantile(vals, max(q - 0.01, 0.0))
            hi = _exact_quantile(vals, min(q + 0.01, 1.0))
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_top_viewed_products_bounds(spark, mid_dir):
    ev = reports.cleaned(spark, mid_dir, "events")
    exact = {r.product_id: r["count"] for r in ev.filter((F.col("event_type") == "view")
                                                         & F.col("product_id").isNotNull())
             .groupBy("product_id").count().collect()}
    top = reports.approx_top_viewed_products(spark, mid_dir).collect()
    assert len(top) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(top) - 1]
    listed = {r.product_id for r in top}
    for r in top:
        assert abs(r.views_approx - exact[r.product_id]) <= 0.01 * exact[r.product_id]
        assert exact[r.product_id] >= 0.99 * twentieth
    for p, n in exact.items():
        if n > 1.01 * twentieth:
            assert p in listed


def test_frequent_itemsets_match_brute_force(spark, small_dir):
    # Every order id is a basket, also one whose lines carry no product id.
    items = (sales_lines(reports.cleaned(spark, small_dir, "orders"))
             .filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.collect_set("product_id").alias("items")).collect())
    counts: Counter = Counter()
    for r in items:
        basket = sorted(r["items"])
        for k in range(1, len(basket) + 1):
            counts.update(itertools.combinations(basket, k))
    need = math.ceil(0.001 * len(items) - 1e-9)
    expected = {c: n for c, n in counts.items() if n >= need}
    got = {tuple(r["items"]): r.freq for r in reports.frequent_itemsets(spark, small_dir).collect()}
    assert got == expected


def test_customer_segments_are_stable(spark, small_dir):
    seg = reports.customer_segments(spark, small_dir).collect()
    rfm = reports.rfm_scores(spark, small_dir).count()
    assert len(seg) == rfm
    feats = [(r.recency_days, math.log1p(r.frequency), math.log1p(r.monetary)) for r in seg]
    n = len(feats)
    means = [sum(f[i] for f in feats) / n for i in range(3)]
    sds = [math.sqrt(sum((f[i] - means[i]) ** 2 for f in feats) / n) or 1.0 for i in range(3)]
    z = [[(f[i] - means[i]) / sds[i] for i in range(3)] for f in feats]
    labels = [r.segment for r in seg]
    assert set(labels) == set(range(5))
    centres = {}
    for s in range(5):
        members = [p for p, lab in zip(z, labels) if lab == s]
        centres[s] = [sum(p[i] for p in members) / len(members) for i in range(3)]
    for p, lab in zip(z, labels):
        own = math.dist(p, centres[lab])
        assert all(own <= math.dist(p, c) + 1e-6 for c in centres.values())


def test_recommendations_skip_reviewed_products(spark, small_dir):
    recs = reports.product_recommendations(spark, small_dir)
    reviewed = reports.cleaned(spark, small_dir, "reviews").select("user_id", "product_id")
    assert recs.join(reviewed, ["user_id", "product_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_user.filter((F.col("n") > 10) | (F.col("n") != F.col("top"))).count() == 0


def test_churn_scores_are_probabilities(spark, small_dir):
    rows = reports.churn_prediction(spark, small_dir).collect()
    assert rows
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
