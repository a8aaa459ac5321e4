"""A hot account holding a third of all events: results stay exact.

The events are made up for the test: one user fires events at gaps that
straddle the 30-minute rule (29:59, 30:00 exactly, 30:01) across hour
boundaries, and other users fire a few events each.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartwheel import ENTITIES
from cartwheel.plans import reports
from cartwheel.sources.raw import raw_schema
from tests.compare import assert_matches_sql


def _events():
    rows = []
    t = dt.datetime(2024, 3, 1, 0, 40, 0)
    gaps = [dt.timedelta(minutes=29, seconds=59), dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1),
            dt.timedelta(seconds=0), dt.timedelta(minutes=5)]
    for i in range(900):
        t = t + gaps[i % len(gaps)]
        kind = ("view", "click", "add_to_cart", "purchase")[i % 4]
        rows.append((f"b{i}", "bot", "p1", f"s{i // 50}", t.strftime("%Y-%m-%d %H:%M:%S"), kind))
    for u in range(600):
        base = dt.datetime(2024, 3, 1 + u % 20, u % 24, 0, 0)
        for k in range(3):
            when = (base + dt.timedelta(minutes=40 * k)).strftime("%Y-%m-%d %H:%M:%S")
            rows.append((f"e{u}-{k}", f"u{u}", f"p{u % 7}", f"t{u}", when, ("view", "click", "purchase")[k]))
    return rows


@pytest.fixture(scope="module")
def skew_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skew"))
    data = {"events": [r + (None, "events/2024-03-01/events-000.csv") for r in _events()]}
    for e in ENTITIES:
        rows = data.get(e, [])
        spark.createDataFrame(rows, raw_schema(e)).coalesce(1).write.parquet(os.path.join(folder, f"raw_{e}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["inactivity_sessions", "funnel_conversion", "session_summary",
                                  "suspected_bot_users", "rolling_7day_active_users", "new_vs_returning_daily"])
def test_hot_account_results_match_sql(spark, skew_dir, name):
    job = getattr(reports, name)
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, skew_dir), skew_dir, sql)


def test_hot_account_share(spark, skew_dir):
    bots = reports.suspected_bot_users(spark, skew_dir).collect()
    assert [r.user_id for r in bots] == ["bot"]
    assert bots[0].event_share == pytest.approx(900 / 2700)
