"""Silver runs that die are counted once and in full; rescued columns become real ones for old and new rows.

The order lines are made up for the test.
"""

from __future__ import annotations

import pytest

from cartwheel.operators.quality import RULES
from cartwheel.sources.raw import raw_path, raw_schema, read_raw_stream
from cartwheel.streaming import silver

LINE = ("o", "u", "p", "1", "5.00", "01-05-2024 10:00:00", "completed")


def deliver(spark, folder, *rescued, quantity="1"):
    rows = [(f"o{i}", *LINE[1:3], quantity, *LINE[4:], text, "orders/2024-01-05/a.csv") for i, text in enumerate(rescued)]
    spark.createDataFrame(rows, raw_schema("orders")).coalesce(1).write.mode("append").parquet(raw_path(folder, "orders"))


def refresh(spark, folder, run=None):
    return silver.refresh_silver(spark, "orders", read_raw_stream(spark, folder, "orders"), folder, run=run)


def history(spark, folder, rule="valid_quantity"):
    return {r.run: (r.passed, r.failed) for r in silver.quality_runs(spark, folder).collect() if r.rule == rule}


@pytest.mark.parametrize("dies_at", ["rows", "counts", "after counts"])
def test_a_run_that_died_is_recorded_once_and_in_full(spark, scratch_dir, monkeypatch, dies_at):
    deliver(spark, scratch_dir, None, None)
    refresh(spark, scratch_dir, "first")
    deliver(spark, scratch_dir, None, None, None, quantity="-1")

    def dying(name, when=lambda *a: True, late=False):
        real = getattr(silver, name)

        def step(*args, **kwargs):
            if not when(*args):
                return real(*args, **kwargs)
            if late:
                real(*args, **kwargs)
            raise RuntimeError("killed")
        return name, step

    of_batch = lambda spark, root, key, *rest: not key.startswith("run-")
    with monkeypatch.context() as patch:
        patch.setattr(silver, *{"rows": dying("append_batch_once", lambda df, path, key: path.endswith("silver_orders")),
                                "counts": dying("_record", of_batch),
                                "after counts": dying("_record", of_batch, late=True)}[dies_at])
        with pytest.raises(Exception):
            refresh(spark, scratch_dir, "second")
    refresh(spark, scratch_dir, "second")
    refresh(spark, scratch_dir, "second")
    refresh(spark, scratch_dir, "third")
    assert history(spark, scratch_dir) == {"first": (2, 0), "second": (0, 3), "third": (0, 0)}
    assert silver.quality_runs(spark, scratch_dir).count() == 3 * len(RULES["orders"])
    assert silver.read_silver(spark, scratch_dir, "orders").count() == 5


def promote(spark, folder, column):
    return silver.promote_column(spark, "orders", column, read_raw_stream(spark, folder, "orders"), folder)


def test_promoted_column_covers_stored_and_later_rows(spark, scratch_dir, monkeypatch):
    deliver(spark, scratch_dir, '{"coupon_code":" aB ","Coupon_Code":"no"}', None, '{"coupon_code":null}', "[1]", "not json")
    refresh(spark, scratch_dir, "first")
    plain = silver.read_silver(spark, scratch_dir, "orders")
    assert "coupon_code" not in plain.columns
    with monkeypatch.context() as patch:
        patch.setattr(silver, "write_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            promote(spark, scratch_dir, "coupon_code")
    assert silver.read_silver(spark, scratch_dir, "orders").columns == plain.columns
    assert promote(spark, scratch_dir, "coupon_code")
    assert not promote(spark, scratch_dir, "coupon_code")
    deliver(spark, scratch_dir, '{"coupon_code":"","gift":"yes"}')
    refresh(spark, scratch_dir, "second")

    def codes(*names):
        return sorted((tuple(r) for r in silver.read_silver(spark, scratch_dir, "orders").select(*names).collect()), key=str)

    assert codes("coupon_code") == sorted([(" aB ",), ("",), *[(None,)] * 4], key=str)
    assert promote(spark, scratch_dir, "gift")
    assert codes("coupon_code", "gift") == sorted([(" aB ", None), ("", "yes"), *[(None, None)] * 4], key=str)
    # Cleaning stored rows anew counts nothing twice.
    assert history(spark, scratch_dir) == {"first": (5, 0), "second": (1, 0)}
    with pytest.raises(ValueError):
        promote(spark, scratch_dir, "Price")
