"""Payments against order lines: odd rows, and what is sent between tasks.  All rows are made up for the test."""

from __future__ import annotations

from cartwheel.operators.sales import payment_reconciliation
from tests.plans import shuffled_rows

LINES = "order_id string, product_id string, price double"
PAYMENTS = "payment_id string, order_id string, amount double, payment_method string, payment_status string"


def test_missing_values_and_repeated_payments(spark):
    lines = spark.createDataFrame([("a", "p", 6.0), ("b", "p", 5.0), ("c", "p", None), ("d", "p", 5.0)], LINES)
    payments = spark.createDataFrame([
        ("1", "a", 3.0, "card", "success"), ("1", "a", 3.0, "card", "success"), ("2", "a", 3.0, "card", "success"), ("3", "a", 9.0, "card", "failed"),
        (None, "b", 5.0, None, "success"), (None, "b", None, None, "success"), (None, "b", 7.0, None, None),
        ("4", "c", 1.0, "card", "success"), ("5", "d", None, "card", "success"), ("6", "e", 2.0, "card", "failed"), ("7", None, 2.0, "card", "success")], PAYMENTS)
    got = {r.order_id: (r.order_total, r.paid_amount, r.reconciliation) for r in payment_reconciliation(lines, payments).collect()}
    assert got == {"a": (6.0, 6.0, "match"), "b": (5.0, 5.0, "match"), "c": (None, 1.0, "mismatch"), "d": (5.0, None, "unpaid"),
                   "e": (None, None, "orphan_payment")}


def test_attempts_without_success_are_sent_once_per_order(spark):
    lines = spark.createDataFrame([("a", "p", 5.0)], LINES)
    payments = spark.range(0, 1000, 1, 4).selectExpr("string(id) AS payment_id", "'a' AS order_id", "double(id) AS amount", "'card' AS payment_method",
                                                     "'failed' AS payment_status")
    reconciled = payment_reconciliation(lines, payments)
    assert [r.reconciliation for r in reconciled.collect()] == ["unpaid"]
    assert shuffled_rows(reconciled) < 20
