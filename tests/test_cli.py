"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from cartwheel.__main__ import jobs, main


def test_job_table_covers_reports():
    table = jobs()
    for name in ("refresh_gold", "silver_refresh_all", "funnel_conversion", "rfm_scores", "users_current"):
        assert name in table


def test_run_prints_a_report(spark, small_dir, capsys):
    assert main(["run", "sales_kpis", small_dir, "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert "total_revenue" in out and "average_order_value" in out


def test_unknown_job_is_refused(spark, small_dir, capsys):
    assert main(["run", "no_such_job", small_dir]) == 2
