"""Named data-quality rules and the operators that apply them.

Rules are SQL predicates over cleaned columns.  They never filter on their
own: ``observe_rules`` counts passes and failures while rows flow through,
``quality_report`` turns the counts into a table in one scan, and
``drop_invalid`` / ``split_quarantine`` are the explicit filtering forms.
A rule that evaluates to NULL counts as failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Rule sets per silver entity: rule name -> SQL predicate on cleaned columns.
EVENT_RULES = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_event_type": "event_type IN ('view', 'click', 'add_to_cart', 'purchase')",
    "valid_event_time": "event_time IS NOT NULL",
    "valid_session_id": "session_id IS NOT NULL",
    "valid_product_id": "product_id IS NOT NULL",
}
INVENTORY_RULES = {
    "valid_product_id": "product_id IS NOT NULL",
    "valid_stock_level": "stock_level >= 0",
}
ORDER_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_product_id": "product_id IS NOT NULL",
    "valid_quantity": "quantity > 0",
    "valid_order_amount": "price > 0",
    "valid_order_timestamp": "order_date IS NOT NULL",
    "valid_order_status": "status IN ('completed', 'cancelled', 'pending')",
}
USER_RULES = {
    "valid_user_id": "user_id IS NOT NULL",
    "valid_email": "email IS NOT NULL",
    "valid_signup_date": "signup_date IS NOT NULL",
}
PRODUCT_RULES = {
    "valid_product_id": "product_id IS NOT NULL",
    "valid_price": "price > 0",
    "valid_category": "category IS NOT NULL",
}
PAYMENT_RULES = {
    "valid_payment_id": "payment_id IS NOT NULL",
    "valid_order_id": "order_id IS NOT NULL",
    "valid_payment_amount": "amount > 0",
}
REVIEW_RULES = {
    "valid_review_id": "review_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_product_id": "product_id IS NOT NULL",
    "valid_rating": "rating BETWEEN 1 AND 5",
}
# The draft integer-id events variant: event rules without the product rule.
EVENT_INT_ID_RULES = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_event_type": "event_type IN ('view', 'click', 'add_to_cart', 'purchase')",
    "valid_event_time": "event_time IS NOT NULL",
    "valid_session_id": "session_id IS NOT NULL",
}

RULES = {
    "events": EVENT_RULES,
    "orders": ORDER_RULES,
    "users": USER_RULES,
    "products": PRODUCT_RULES,
    "payments": PAYMENT_RULES,
    "inventory": INVENTORY_RULES,
    "reviews": REVIEW_RULES,
}


def passes(predicate: str) -> Column:
    """True where the rule holds; NULL results count as failures."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_pass(rules: dict[str, str]) -> Column:
    out = None
    for predicate in rules.values():
        out = passes(predicate) if out is None else out & passes(predicate)
    return out if out is not None else F.lit(True)


def rule_counts(rules: dict[str, str]) -> list[Column]:
    """Aggregates that count all ``rows`` and, under each rule's name, those that pass it."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(passes(p)).alias(r) for r, p in rules.items()]]


def observe_rules(df: DataFrame, rules: dict[str, str], into: Observation | str) -> DataFrame:
    """Count passes per rule as rows flow through, keeping every row.

    The counts (``rows`` and one under each rule's name) arrive in an ``Observation``,
    or among the metrics of a stream under a name.
    """
    return df.observe(into, *rule_counts(rules))


def quality_report(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per rule with passed and failed counts, from a single scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(passes(p)).alias(f"_p{i}") for i, p in enumerate(rules.values())],
    )
    pairs = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"_p{i}").alias("passed"))
        for i, rule in enumerate(rules)
    ])
    return (counts.select(F.col("_rows"), F.inline(pairs))
            .select("rule", "passed", (F.col("_rows") - F.col("passed")).alias("failed")))


def drop_invalid(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep only rows passing every rule."""
    return df.filter(all_pass(rules))


def failed_rule_names(rules: dict[str, str]) -> Column:
    """Sorted array of the names of the rules a row fails."""
    names = [F.when(~passes(p), F.lit(r)) for r, p in sorted(rules.items())]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def split_quarantine(df: DataFrame, rules: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantine); quarantine rows carry ``failed_rules``."""
    flagged = df.withColumn("failed_rules", failed_rule_names(rules))
    valid = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantine = flagged.filter(F.size("failed_rules") > 0)
    return valid, quarantine
