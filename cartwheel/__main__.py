"""Command line: run one job over a folder of raw tables, or the full CSV refresh.

    python -m cartwheel list
    python -m cartwheel run <job> <raw-folder> [--show N] [--output PATH]
    python -m cartwheel full-refresh <csv-root> <lake-root>

``run`` prints the job's result (or writes it as Parquet to a new ``--output``
folder).  Settings such as the master and ``spark.checkpoint.dir`` come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import gold, marketing, order_facts, reports
from cartwheel.plans.refresh import run_full_refresh
from cartwheel.session import build_session
from cartwheel.streaming import counts, dedup, silver, upserts


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of (session, raw folder), by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "refresh_gold": gold.refresh_gold,
        "daily_active_users": gold.daily_active_users_table,
        "weekly_active_users": gold.weekly_active_users_table,
        "monthly_active_users": gold.monthly_active_users_table,
        "product_performance": gold.product_performance_table,
        "category_performance": gold.category_performance_table,
        "cohort_retention": gold.cohort_retention_table,
        "silver_refresh_all": silver.silver_refresh_all,
        "silver_events_int_ids": silver.silver_events_int_ids,
        "drop_invalid_events": silver.drop_invalid_events,
        "quarantine_orders": silver.quarantine_orders,
        "dedup_events": dedup.dedup_events,
        "streaming_hourly_event_counts": counts.streaming_hourly_event_counts,
        "users_current": upserts.users_current,
        "products_current": upserts.products_current,
        "inventory_current": upserts.inventory_current,
        "users_history": upserts.users_history,
        "monthly_dashboard": gold.monthly_dashboard,
        "promote_rescued_column": silver.promote_rescued_column,
        "order_lines_point_in_time": order_facts.order_lines_point_in_time,
        "channel_attribution": marketing.channel_attribution,
        "purchase_tracking_audit": marketing.purchase_tracking_audit,
    }
    for entity in ("events", "orders", "users", "products", "payments", "inventory", "reviews"):
        found[f"silver_{entity}"] = getattr(silver, f"silver_{entity}")
    for name in dir(reports):
        fn = getattr(reports, name)
        if name.startswith("_") or name in found or not callable(fn) or getattr(fn, "__module__", "") != reports.__name__:
            continue
        if fn.__code__.co_varnames[:2] == ("spark", "source_dir"):
            found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output", help="new folder to write the result to as Parquet")
    full = sub.add_parser("full-refresh", help="CSV folders through bronze and silver to gold")
    full.add_argument("csv_root")
    full.add_argument("lake_root")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {summary}")
        return 0
    spark = build_session()
    if args.command == "full-refresh":
        run_full_refresh(spark, args.csv_root, args.lake_root).show(100, truncate=False)
        return 0
    table = jobs()
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m cartwheel list'", file=sys.stderr)
        return 2
    result = table[args.job](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
