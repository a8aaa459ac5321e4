"""Exact rank counts against a brute-force count, including a value held by a third of the rows."""

from __future__ import annotations

import random

from cartwheel.operators.ranking import count_below


def test_count_below_matches_brute_force(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 200) for _ in range(600)] + [50] * 300 + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: (r.below, r.n) for r in count_below(df, "v", ranges=8).collect()}
    present = [v for v in values if v is not None]
    expected = {v: (sum(1 for x in present if x < v), present.count(v)) for v in set(present)}
    assert got == expected


def test_count_below_single_range(spark):
    df = spark.createDataFrame([(x,) for x in [3.5, 1.0, 1.0, 2.25]], "v double")
    got = {r.v: r.below for r in count_below(df, "v", ranges=1).collect()}
    assert got == {1.0: 0, 2.25: 2, 3.5: 3}
