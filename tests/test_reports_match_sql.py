"""Each report equals its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from cartwheel.plans import  reports
from cartwheel.streaming import dedup, upserts
from tests.compare import assert_matches_sql


MORE_CASES = {
    "funnel_reach": (reports.funnel_reach, reports.FUNNEL_REACH_SQL),
    "funnel_conversion": (reports.funnel_conversion, reports.FUNNEL_CONVERSION_SQL),
    "cart_abandonment": (reports.cart_abandonment, reports.CART_ABANDONMENT_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "inactivity_sessions": (reports.inactivity_sessions, reports.INACTIVITY_SESSIONS_SQL),
    "product_conversion_rates": (reports.product_conversion_rates, reports.PRODUCT_CONVERSION_RATES_SQL),
    "orphan_references": (reports.orphan_references, reports.ORPHAN_REFERENCES_SQL),
    "duplicate_keys_report": (reports.duplicate_keys_report, reports.DUPLICATE_KEYS_REPORT_SQL),
    "rescued_columns_report": (reports.rescued_columns_report, reports.RESCUED_COLUMNS_REPORT_SQL),
    "source_file_audit": (reports.source_file_audit, reports.SOURCE_FILE_AUDIT_SQL),
    "rfm_scores": (reports.rfm_scores, reports.RFM_SCORES_SQL),
    "product_rating_summary": (reports.product_rating_summary, reports.PRODUCT_RATING_SUMMARY_SQL),
    "co_purchase_pairs": (reports.co_purchase_pairs, reports.CO_PURCHASE_PAIRS_SQL),
    "daily_purchase_conversion": (reports.daily_purchase_conversion, reports.DAILY_PURCHASE_CONVERSION_SQL),
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_more_reports_match_reference_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    job, sql = MORE_CASES[name]
    assert_matches_sql(job(spark, source_dir), source_dir, sql)



# Reports whose answer is exact on the small data set (no differing copies of a key
# in its newest file), plus the stream-fed tables after one refresh.
SMALL_ONLY = {
    "users_current": (reports.users_current, reports.USERS_CURRENT_SQL),
    "products_current": (reports.products_current, reports.PRODUCTS_CURRENT_SQL),
    "inventory_current": (reports.inventory_current, reports.INVENTORY_CURRENT_SQL),
    "users_current_stream": (upserts.users_current, reports.USERS_CURRENT_SQL),
    "inventory_current_stream": (upserts.inventory_current, reports.INVENTORY_CURRENT_SQL),
    "users_history": (reports.users_history, reports.USERS_HISTORY_SQL),
    "low_stock_products": (reports.low_stock_products, reports.LOW_STOCK_PRODUCTS_SQL),
    "revenue_by_city": (reports.revenue_by_city, reports.REVENUE_BY_CITY_SQL),
    "active_users_by_device": (reports.active_users_by_device, reports.ACTIVE_USERS_BY_DEVICE_SQL),
    "price_anomalies": (reports.price_anomalies, reports.PRICE_ANOMALIES_SQL),
    "inventory_days_of_cover": (reports.inventory_days_of_cover, reports.INVENTORY_DAYS_OF_COVER_SQL),
    "time_to_first_purchase": (reports.time_to_first_purchase, reports.TIME_TO_FIRST_PURCHASE_SQL),
    "customer_360": (reports.customer_360, reports.CUSTOMER_360_SQL),
    "funnel_reach_by_category": (reports.funnel_reach_by_category, reports.FUNNEL_REACH_BY_CATEGORY_SQL),
    "dedup_events": (dedup.dedup_events, reports.DEDUP_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_small_reports_match_reference_sql(spark, small_dir, name):
    job, sql = SMALL_ONLY[name]
    assert_matches_sql(job(spark, small_dir), small_dir, sql)
