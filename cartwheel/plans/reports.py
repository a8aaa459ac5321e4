"""Report jobs over the raw tables of one folder, with their reference SQL.

Each function reads the raw tables it needs, cleans them as their silver
tables and returns the report as a DataFrame.  Only bounded values reach the
driver (quantile cut points, model parameters); rows never do.  The ``*_SQL``
constants state the same reports in DuckDB's dialect over the raw tables and
serve as independent checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import ENTITIES
from cartwheel.operators import activity, approx, baskets, current, customers, forecast, funnel, hygiene, models, quality, sales
from cartwheel.operators.cleaning import CLEAN_SQL, clean_events_int_ids
from cartwheel.plans import gold, inputs
from cartwheel.plans.gold import FIRST_PURCHASE_CTE
from cartwheel.plans.inputs import cleaned
from cartwheel.session import prepare
from cartwheel.sources.raw import read_raw
from cartwheel.streaming import silver as silver_sql


# --- activity -------------------------------------------------------------

def weekly_active_users_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly active users per ISO week-numbering year and ISO week."""
    return activity.weekly_active_users(cleaned(spark, source_dir, "events"), iso_year=True)


def stickiness_dau_mau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each date's active users divided by its calendar month's active users."""
    return activity.stickiness(cleaned(spark, source_dir, "events"))


def rolling_7day_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users over the ``days`` dates ending on each date that has events."""
    return activity.rolling_active_users(cleaned(spark, source_dir, "events"), days=7)


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date: active users, those seen for the first time, and returning ones."""
    return activity.new_vs_returning(cleaned(spark, source_dir, "events"))


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per (weekday 1=Monday..7=Sunday, UTC hour)."""
    return activity.hourly_traffic_profile(cleaned(spark, source_dir, "events"))


def active_users_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active users split by each user's current device (NULL when unknown)."""
    return activity.active_users_by_device(cleaned(spark, source_dir, "events"),
                                           inputs.users_current(spark, source_dir))


def suspected_bot_users(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Users whose event rows exceed ``share`` of all active event rows."""
    return activity.suspected_bots(cleaned(spark, source_dir, "events"), share=share)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival date: rows, timed rows, rows late by more than a day, largest lag."""
    return activity.late_event_report(cleaned(spark, source_dir, "events", keep=("_source_file",)))


# --- sales ----------------------------------------------------------------

def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's earliest completed order date (any price); NULL if none is dated."""
    return sales.first_purchase(cleaned(spark, source_dir, "orders"))


def cohort_retention_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention as shares of each dated cohort, by months since the first purchase."""
    return sales.cohort_retention_rates(cleaned(spark, source_dir, "orders"))


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value."""
    return sales.sales_kpis(cleaned(spark, source_dir, "orders"))


def sales_kpis_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value."""
    return sales.sales_kpis(cleaned(spark, source_dir, "orders"), grain="day")


def sales_kpis_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value."""
    return sales.sales_kpis(cleaned(spark, source_dir, "orders"), grain="week")


def sales_kpis_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value."""
    return sales.sales_kpis(cleaned(spark, source_dir, "orders"), grain="month")


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct orders, revenue, first and last order dates, average order value."""
    return sales.customer_lifetime_value(cleaned(spark, source_dir, "orders"))


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and customers per current customer city (NULL when unknown)."""
    return sales.revenue_by_city(cleaned(spark, source_dir, "orders"), inputs.users_current(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best sellers by revenue within each category."""
    perf = sales.product_performance(cleaned(spark, source_dir, "orders"), cleaned(spark, source_dir, "products"))
    return sales.top_products_per_category(perf)


def category_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (category, year) with one column per calendar month m01..m12."""
    return sales.category_month_pivot(cleaned(spark, source_dir, "orders"), cleaned(spark, source_dir, "products"))


def sales_cube_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders at four grouping levels of (category, month)."""
    return sales.sales_cube_category_month(cleaned(spark, source_dir, "orders"),
                                           cleaned(spark, source_dir, "products"))


def price_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose unit price is below ``low`` or above ``high`` times the current list price."""
    return sales.price_anomalies(cleaned(spark, source_dir, "orders"), inputs.products_current(spark, source_dir))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, distinct orders and positive line value per status, flagging unknown statuses."""
    return sales.order_status_summary(cleaned(spark, source_dir, "orders"))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts, successes, success rate and collected amount per payment method."""
    return sales.payment_method_mix(cleaned(spark, source_dir, "payments"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each order id as match, mismatch, unpaid or orphan_payment."""
    return sales.payment_reconciliation(cleaned(spark, source_dir, "orders"), cleaned(spark, source_dir, "payments"))


def inventory_days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per stocked product over the last ``window_days`` sales dates and days of cover."""
    return sales.inventory_days_of_cover(inputs.inventory_current(spark, source_dir),
                                         cleaned(spark, source_dir, "orders"))


def low_stock_products(spark: SparkSession, source_dir: str, threshold: int = 5) -> DataFrame:
    """Catalogue products whose latest stock is at least 0 and below ``threshold``."""
    return sales.low_stock_products(inputs.inventory_current(spark, source_dir),
                                    inputs.products_current(spark, source_dir), threshold=threshold)


def time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: users, buyers, conversion and exact median days to first purchase."""
    return sales.time_to_first_purchase(inputs.users_current(spark, source_dir), cleaned(spark, source_dir, "orders"))


def demand_forecast(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 3, 4), days: int = 28) -> DataFrame:
    """Units of each product expected to sell in the four weeks from ``start``, and those really sold."""
    return forecast.demand_forecast(cleaned(spark, source_dir, "orders"), start, days)


# --- current state --------------------------------------------------------

def users_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current profile per user id (batch form of the streaming upsert)."""
    return inputs.users_current(spark, source_dir)


def products_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current catalogue entry per product id (batch form of the streaming upsert)."""
    return inputs.products_current(spark, source_dir)


def inventory_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock snapshot per product id (batch form of the streaming upsert)."""
    return inputs.inventory_current(spark, source_dir)


def users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each user's distinct consecutive profile versions."""
    return current.users_history(cleaned(spark, source_dir, "users", keep=("_source_file",)))


# --- quality --------------------------------------------------------------

def _quality(entity: str):
    def report(spark: SparkSession, source_dir: str) -> DataFrame:
        return quality.quality_report(cleaned(spark, source_dir, entity), quality.RULES[entity])
    report.__name__ = f"quality_{entity}"
    report.__doc__ = f"Passed and failed counts of each {entity} rule over the cleaned rows."
    return report


quality_events = _quality("events")
quality_orders = _quality("orders")
quality_users = _quality("users")
quality_products = _quality("products")
quality_payments = _quality("payments")
quality_inventory = _quality("inventory")
quality_reviews = _quality("reviews")


def quality_events_int_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts for the draft integer-id events variant, before any row is dropped."""
    prepare(spark)
    events = clean_events_int_ids(read_raw(spark, source_dir, "events"))
    return quality.quality_report(events, quality.EVENT_INT_ID_RULES)


def quality_report_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 28 rules of the seven entities, with row counts and failed shares."""
    parts = []
    for entity in ENTITIES:
        rep = quality.quality_report(cleaned(spark, source_dir, entity), quality.RULES[entity])
        parts.append(rep.select(F.lit(entity).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    row_count = F.col("passed") + F.col("failed")
    return out.select("entity", "rule", row_count.alias("row_count"), "passed", "failed",
                      F.try_divide(F.col("failed"), row_count).alias("failed_share"))


# Reference SQL (DuckDB dialect) for the reports above, over the raw tables.

_EV = CLEAN_SQL["events"]
_OR = CLEAN_SQL["orders"]
_ACTIVE = "user_id IS NOT NULL AND event_time IS NOT NULL"
_SALES = "status = 'completed' AND price > 0"

WEEKLY_ACTIVE_USERS_ISO_SQL = f"""WITH {_EV}
SELECT CAST(yearweek(event_time) // 100 AS INTEGER) AS year, CAST(weekofyear(event_time) AS INTEGER) AS week_number,
       count(DISTINCT user_id) AS weekly_active_users
FROM clean_events WHERE {_ACTIVE} GROUP BY 1, 2"""

FIRST_PURCHASE_SQL = f"WITH {_OR}, {FIRST_PURCHASE_CTE} SELECT * FROM first_purchase"

COHORT_RETENTION_RATES_SQL = f"""WITH {_OR}, {FIRST_PURCHASE_CTE},
cells AS (
  SELECT year(fp.first_purchase_date) AS cy, month(fp.first_purchase_date) AS cm,
         year(o.order_date) AS ay, month(o.order_date) AS am, count(DISTINCT o.user_id) AS retained
  FROM clean_orders o JOIN first_purchase fp ON o.user_id = fp.user_id
  WHERE o.status = 'completed' GROUP BY 1, 2, 3, 4),
sizes AS (
  SELECT year(first_purchase_date) AS cy, month(first_purchase_date) AS cm, count(DISTINCT user_id) AS n
  FROM first_purchase WHERE first_purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(c.cy AS INTEGER) AS cohort_year, CAST(c.cm AS INTEGER) AS cohort_month,
       CAST((c.ay * 12 + c.am) - (c.cy * 12 + c.cm) AS INTEGER) AS months_since,
       s.n AS cohort_size, c.retained AS retained_users, c.retained / s.n AS retention_rate
FROM cells c JOIN sizes s ON c.cy = s.cy AND c.cm = s.cm
WHERE c.ay IS NOT NULL AND c.am IS NOT NULL"""

_KPI = """sum(price) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_customers,
       CASE WHEN count(DISTINCT order_id) > 0 THEN sum(price) / count(DISTINCT order_id) END AS average_order_value"""

SALES_KPIS_SQL = f"WITH {_OR} SELECT {_KPI} FROM clean_orders WHERE {_SALES}"
SALES_KPIS_DAILY_SQL = (f"WITH {_OR} SELECT CAST(order_date AS DATE) AS period, {_KPI} "
                        f"FROM clean_orders WHERE {_SALES} GROUP BY 1")
SALES_KPIS_WEEKLY_SQL = (f"WITH {_OR} SELECT CAST(date_trunc('week', order_date) AS DATE) AS period, {_KPI} "
                         f"FROM clean_orders WHERE {_SALES} GROUP BY 1")
SALES_KPIS_MONTHLY_SQL = (f"WITH {_OR} SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, {_KPI} "
                          f"FROM clean_orders WHERE {_SALES} GROUP BY 1")

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_OR}
SELECT user_id, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
       min(CAST(order_date AS DATE)) AS first_order_date, max(CAST(order_date AS DATE)) AS last_order_date,
       CASE WHEN count(DISTINCT order_id) > 0 THEN sum(price) / count(DISTINCT order_id) END AS average_order_value
FROM clean_orders WHERE {_SALES} AND user_id IS NOT NULL GROUP BY user_id"""

ORDER_STATUS_SUMMARY_SQL = f"""WITH {_OR}
SELECT status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(CASE WHEN price > 0 THEN price END) AS line_value,
       coalesce(status IN ('completed', 'cancelled', 'pending'), false) AS allowed
FROM clean_orders GROUP BY status"""

PAYMENT_METHOD_MIX_SQL = f"""WITH {CLEAN_SQL['payments']}
SELECT payment_method, count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'success') AS successful,
       count(*) FILTER (WHERE payment_status = 'success') / count(*) AS success_rate,
       sum(amount) FILTER (WHERE payment_status = 'success') AS success_amount
FROM clean_payments GROUP BY payment_method"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {_OR}, {CLEAN_SQL['payments']},
lines AS (SELECT DISTINCT order_id, user_id, product_id, quantity, price, order_date, status FROM clean_orders),
pays AS (SELECT DISTINCT payment_id, order_id, amount, payment_method, payment_status FROM clean_payments),
t AS (SELECT order_id, sum(price) AS order_total FROM lines WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, sum(amount) FILTER (WHERE payment_status = 'success') AS paid_amount
      FROM pays WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(t.order_id, p.order_id) AS order_id, t.order_total, p.paid_amount,
       p.paid_amount - t.order_total AS difference,
       CASE WHEN t.order_id IS NULL THEN 'orphan_payment'
            WHEN p.paid_amount IS NULL THEN 'unpaid'
            WHEN abs(p.paid_amount - t.order_total) <= 0.01 + 1e-9 THEN 'match'
            ELSE 'mismatch' END AS reconciliation
FROM t FULL OUTER JOIN p ON t.order_id = p.order_id"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH {_EV}
SELECT CAST(isodow(event_time) AS INTEGER) AS day_of_week, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1, 2"""

STICKINESS_DAU_MAU_SQL = f"""WITH {_EV},
d AS (SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS dau
      FROM clean_events WHERE {_ACTIVE} GROUP BY 1),
m AS (SELECT date_trunc('month', event_time) AS ms, count(DISTINCT user_id) AS mau
      FROM clean_events WHERE {_ACTIVE} GROUP BY 1)
SELECT d.activity_date, d.dau AS daily_active_users, m.mau AS monthly_active_users, d.dau / m.mau AS stickiness
FROM d JOIN m ON date_trunc('month', d.activity_date) = m.ms"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""WITH {_EV},
ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM clean_events WHERE {_ACTIVE}),
days AS (SELECT DISTINCT d FROM ud)
SELECT days.d AS activity_date, count(DISTINCT ud.user_id) AS active_users_7d
FROM days JOIN ud ON ud.d BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY days.d"""

NEW_VS_RETURNING_DAILY_SQL = f"""WITH {_EV},
ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM clean_events WHERE {_ACTIVE}),
f AS (SELECT user_id, min(d) AS fd FROM ud GROUP BY user_id)
SELECT ud.d AS activity_date, count(*) AS active_users,
       count(*) FILTER (WHERE f.fd = ud.d) AS new_users,
       count(*) - count(*) FILTER (WHERE f.fd = ud.d) AS returning_users
FROM ud JOIN f USING (user_id) GROUP BY ud.d"""

SUSPECTED_BOT_USERS_SQL = f"""WITH {_EV},
a AS (SELECT user_id, CAST(event_time AS DATE) AS d FROM clean_events WHERE {_ACTIVE}),
n AS (SELECT count(*) AS total FROM a),
pd AS (SELECT user_id, d, count(*) AS c FROM a GROUP BY 1, 2),
pu AS (SELECT user_id, sum(c) AS events, count(*) AS active_days, max(c) AS max_daily_events FROM pd GROUP BY 1)
SELECT user_id, CAST(events AS BIGINT) AS events, events / total AS event_share, active_days,
       max_daily_events
FROM pu, n WHERE events > 0.01 * total"""

LATE_EVENT_REPORT_SQL = f"""WITH {_EV},
r AS (SELECT CAST(regexp_extract(_source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS arrival_date,
             event_time FROM clean_events)
SELECT arrival_date, count(*) AS row_count, count(event_time) AS timed_rows,
       count(*) FILTER (WHERE arrival_date - CAST(event_time AS DATE) > 1) AS late_rows,
       CAST(max(arrival_date - CAST(event_time AS DATE)) AS INTEGER) AS max_lag_days
FROM r GROUP BY arrival_date"""


def _quality_sql(entity: str, rules: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({pred}, false)) AS passed, "
             f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS failed FROM clean_{entity}"
             for name, pred in rules.items()]
    return f"WITH {CLEAN_SQL[entity]}\n" + "\nUNION ALL ".join(parts)


QUALITY_EVENTS_SQL = _quality_sql("events", quality.EVENT_RULES)
QUALITY_ORDERS_SQL = _quality_sql("orders", quality.ORDER_RULES)
QUALITY_USERS_SQL = _quality_sql("users", quality.USER_RULES)
QUALITY_PRODUCTS_SQL = _quality_sql("products", quality.PRODUCT_RULES)
QUALITY_PAYMENTS_SQL = _quality_sql("payments", quality.PAYMENT_RULES)
QUALITY_INVENTORY_SQL = _quality_sql("inventory", quality.INVENTORY_RULES)
QUALITY_REVIEWS_SQL = _quality_sql("reviews", quality.REVIEW_RULES)

QUALITY_REPORT_ALL_SQL = "WITH " + ",\n".join(CLEAN_SQL[e] for e in ENTITIES) + ",\nallq AS (" + "\nUNION ALL ".join(
    f"SELECT '{e}' AS entity, '{name}' AS rule, count(*) AS row_count, "
    f"count(*) FILTER (WHERE coalesce({pred}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS failed FROM clean_{e}"
    for e in ENTITIES for name, pred in quality.RULES[e].items()
) + ")\nSELECT entity, rule, row_count, passed, failed, failed / row_count AS failed_share FROM allq"


# --- funnels and sessions ---------------------------------------------------



def funnel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users who did each step's event type at least once, in any order."""
    return funnel.funnel_reach(cleaned(spark, source_dir, "events"))


def funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions reaching each step strictly after reaching the previous one."""
    return funnel.funnel_conversion(cleaned(spark, source_dir, "events"))


def funnel_reach_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel reach per product category (NULL for unknown or uncategorised products)."""
    return funnel.funnel_reach_by_category(cleaned(spark, source_dir, "events"),
                                           inputs.products_current(spark, source_dir))


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of a session's first add-to-cart: cart sessions and those never purchased after."""
    return funnel.cart_abandonment(cleaned(spark, source_dir, "events"))


def daily_purchase_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date: active users, users with a purchase event, and their ratio."""
    return funnel.daily_purchase_conversion(cleaned(spark, source_dir, "events"))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (user, session): span, events, distinct products, purchase reached."""
    return funnel.session_summary(cleaned(spark, source_dir, "events"))


def inactivity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions rebuilt from activity: a new one starts after more than ``gap_minutes`` idle."""
    return funnel.inactivity_sessions(cleaned(spark, source_dir, "events"))


def product_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: distinct viewers and purchasers, view and purchase rows, conversion."""
    return funnel.product_conversion_rates(cleaned(spark, source_dir, "events"))


# --- hygiene ------------------------------------------------------------------

# Key column of each raw table for the duplicate-key report: its first column.
RAW_KEYS = {"events": "event_id", "orders": "order_id", "users": "user_id", "products": "product_id",
            "payments": "payment_id", "inventory": "product_id", "reviews": "review_id"}


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation: child rows with a value, those matching no parent id, and distinct such values."""
    return hygiene.orphan_references({e: cleaned(spark, source_dir, e) for e in ENTITIES})


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, NULL keys, distinct and repeated keys, fully repeated rows."""
    prepare(spark)
    parts = [hygiene.duplicate_keys(read_raw(spark, source_dir, e), f"raw_{e}", RAW_KEYS[e]) for e in ENTITIES]
    return hygiene.union_all(parts)


def rescued_columns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and rescued column: rows carrying it, first and last file."""
    prepare(spark)
    parts = [hygiene.rescued_columns(read_raw(spark, source_dir, e), f"raw_{e}") for e in ENTITIES]
    return hygiene.union_all(parts)


def source_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity and raw file: rows, rows failing a rule, rows with rescued data."""
    parts = [hygiene.source_file_audit(cleaned(spark, source_dir, e, keep=("_source_file", "_rescued_data")),
                                       e, quality.RULES[e]) for e in ENTITIES]
    return hygiene.union_all(parts)


# --- customers ----------------------------------------------------------------

def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary values and their 1-5 scores per customer."""
    return customers.rfm_scores(cleaned(spark, source_dir, "orders"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign customers to ``k`` segments by standardised recency, log frequency and log spend."""
    return models.customer_segments(rfm_scores(spark, source_dir))


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: review rows, distinct reviewers, mean rating, five-star share."""
    return customers.product_rating_summary(cleaned(spark, source_dir, "reviews"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per current user; every side is pre-aggregated to one row per user."""
    return customers.customer_360(inputs.users_current(spark, source_dir), cleaned(spark, source_dir, "orders"),
                                  cleaned(spark, source_dir, "events"), cleaned(spark, source_dir, "reviews"))


def co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    return baskets.co_purchase_pairs(cleaned(spark, source_dir, "orders"))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product set contained in at least ``min_support`` of baskets, with its basket count."""
    return baskets.frequent_itemsets(cleaned(spark, source_dir, "orders"))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """``top`` products per reviewer that they have not reviewed, by ALS matrix factorisation."""
    return models.product_recommendations(cleaned(spark, source_dir, "reviews"))


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase probability of sessions starting on or after ``split``, learned from earlier ones."""
    return models.purchase_propensity(cleaned(spark, source_dir, "events"))


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each buyer as of ``score_cutoff`` makes no purchase in the next quarter."""
    return models.churn_prediction(cleaned(spark, source_dir, "orders"), cleaned(spark, source_dir, "events"))


# --- sketches -------------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per date (HyperLogLog++, relative standard deviation ``rsd``)."""
    return approx.approx_daily_active_users(cleaned(spark, source_dir, "events"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of an order's first dated line: order count and approximate p50/p90/p99 of order value."""
    return approx.approx_order_value_quantiles(cleaned(spark, source_dir, "orders"))


def approx_top_viewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``top`` most viewed products with their view counts."""
    return approx.top_viewed_products(cleaned(spark, source_dir, "events"))


# Reference SQL (DuckDB dialect) for the funnel, session, hygiene and customer reports.
_ACT = f"active AS (SELECT * FROM clean_events WHERE {_ACTIVE})"
_SESS = "sess AS (SELECT * FROM active WHERE session_id IS NOT NULL)"
_STEPS = ("view", "click", "add_to_cart", "purchase")

FUNNEL_REACH_SQL = f"""WITH {_EV}, {_ACT},
steps(step, event_type) AS (VALUES {", ".join(f"({i + 1}, '{s}')" for i, s in enumerate(_STEPS))}),
c AS (SELECT s.step, s.event_type, count(DISTINCT a.user_id) AS users
      FROM steps s LEFT JOIN active a ON a.event_type = s.event_type GROUP BY 1, 2)
SELECT CAST(step AS INTEGER) AS step, event_type, users,
       CASE WHEN first_value(users) OVER (ORDER BY step) > 0 THEN users / first_value(users) OVER (ORDER BY step)
       END AS share_of_first
FROM c"""

FUNNEL_CONVERSION_SQL = f"""WITH {_EV}, {_ACT}, {_SESS},
r1 AS (SELECT user_id, session_id, min(event_time) AS t FROM sess WHERE event_type = 'view' GROUP BY 1, 2),
r2 AS (SELECT s.user_id, s.session_id, min(s.event_time) AS t FROM sess s
       JOIN r1 ON s.user_id = r1.user_id AND s.session_id = r1.session_id
       WHERE s.event_type = 'click' AND s.event_time > r1.t GROUP BY 1, 2),
r3 AS (SELECT s.user_id, s.session_id, min(s.event_time) AS t FROM sess s
       JOIN r2 ON s.user_id = r2.user_id AND s.session_id = r2.session_id
       WHERE s.event_type = 'add_to_cart' AND s.event_time > r2.t GROUP BY 1, 2),
r4 AS (SELECT s.user_id, s.session_id, min(s.event_time) AS t FROM sess s
       JOIN r3 ON s.user_id = r3.user_id AND s.session_id = r3.session_id
       WHERE s.event_type = 'purchase' AND s.event_time > r3.t GROUP BY 1, 2),
c AS (SELECT 1 AS step, 'view' AS event_type, count(*) AS sessions FROM r1
      UNION ALL SELECT 2, 'click', count(*) FROM r2
      UNION ALL SELECT 3, 'add_to_cart', count(*) FROM r3
      UNION ALL SELECT 4, 'purchase', count(*) FROM r4)
SELECT CAST(step AS INTEGER) AS step, event_type, sessions,
       CASE WHEN lag(sessions) OVER (ORDER BY step) > 0 THEN sessions / lag(sessions) OVER (ORDER BY step) END
         AS step_rate,
       CASE WHEN first_value(sessions) OVER (ORDER BY step) > 0
            THEN sessions / first_value(sessions) OVER (ORDER BY step) END AS overall_rate
FROM c"""

CART_ABANDONMENT_SQL = f"""WITH {_EV}, {_ACT}, {_SESS},
s AS (SELECT user_id, session_id,
             min(event_time) FILTER (WHERE event_type = 'add_to_cart') AS cart_at,
             max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase
      FROM sess GROUP BY 1, 2)
SELECT CAST(year(cart_at) AS INTEGER) AS year, CAST(month(cart_at) AS INTEGER) AS month,
       count(*) AS cart_sessions,
       count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < cart_at) AS abandoned_sessions,
       count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < cart_at) / count(*) AS abandonment_rate
FROM s WHERE cart_at IS NOT NULL GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = f"""WITH {_EV}, {_ACT}, {_SESS}
SELECT user_id, session_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS distinct_products,
       coalesce(bool_or(event_type = 'purchase'), false) AS reached_purchase
FROM sess GROUP BY 1, 2"""

INACTIVITY_SESSIONS_SQL = f"""WITH {_EV}, {_ACT},
l AS (SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
      FROM active),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM l),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM f)
SELECT user_id, CAST(sn AS INTEGER) AS session_number, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events
FROM n GROUP BY 1, 2"""

PRODUCT_CONVERSION_RATES_SQL = f"""WITH {_EV}, {_ACT}
SELECT product_id,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasers,
       count(*) FILTER (WHERE event_type = 'view') AS view_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'view') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')
                 / count(DISTINCT user_id) FILTER (WHERE event_type = 'view') END AS conversion_rate
FROM active WHERE product_id IS NOT NULL GROUP BY product_id"""

_ALL_CLEAN = ", ".join(CLEAN_SQL[e] for e in ENTITIES)

ORPHAN_REFERENCES_SQL = f"WITH {_ALL_CLEAN}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE par.v IS NULL) AS dangling,
       count(DISTINCT ch.v) FILTER (WHERE par.v IS NULL) AS dangling_keys
FROM (SELECT {cc} AS v FROM clean_{c} WHERE {cc} IS NOT NULL) ch
LEFT JOIN (SELECT DISTINCT {pc} AS v FROM clean_{p} WHERE {pc} IS NOT NULL) par ON ch.v = par.v"""
    for c, cc, p, pc in hygiene.RELATIONS)


def _raw_cols(entity: str) -> str:
    from cartwheel.sources.raw import RAW_COLUMNS
    return ", ".join(list(RAW_COLUMNS[entity]) + ["_rescued_data"])


DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT 'raw_{e}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       count(DISTINCT {k}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM raw_{e} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_raw_cols(e)} FROM raw_{e})) AS duplicate_rows
FROM raw_{e}""" for e, k in RAW_KEYS.items())

RESCUED_COLUMNS_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT 'raw_{e}' AS table_name, column_name, count(*) AS row_count, min(_source_file) AS first_file,
       max(_source_file) AS last_file
FROM (SELECT unnest(coalesce(
        CASE WHEN json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
             THEN list_distinct(json_keys(_rescued_data)) END, [NULL::VARCHAR])) AS column_name, _source_file
      FROM raw_{e} WHERE _rescued_data IS NOT NULL)
GROUP BY column_name""" for e in ENTITIES)

SOURCE_FILE_AUDIT_SQL = f"WITH {_ALL_CLEAN}\n" + "\nUNION ALL ".join(
    f"""SELECT '{e}' AS entity, _source_file AS source_file, count(*) AS row_count,
       count(*) FILTER (WHERE NOT ({" AND ".join(f"coalesce({p}, false)" for p in quality.RULES[e].values())}))
         AS failing_rows,
       count(_rescued_data) AS rescued_rows
FROM clean_{e} GROUP BY _source_file""" for e in ENTITIES)

RFM_SCORES_SQL = f"""WITH {_OR},
u AS (SELECT user_id, CAST(DATE '2025-04-01' - max(CAST(order_date AS DATE)) AS INTEGER) AS recency_days,
             count(DISTINCT order_id) AS frequency, round(sum(price), 2) AS monetary
      FROM clean_orders WHERE {_SALES} AND user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id),
w AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
             rank() OVER (ORDER BY frequency) - 1 AS wf,
             rank() OVER (ORDER BY monetary) - 1 AS wm FROM u),
s AS (SELECT user_id, recency_days, frequency, monetary,
             CAST(1 + floor(5 * wr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * wf / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * wm / n) AS INTEGER) AS m_score FROM w)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s"""

PRODUCT_RATING_SUMMARY_SQL = f"""WITH {CLEAN_SQL['reviews']},
d AS (SELECT DISTINCT review_id, user_id, product_id, rating FROM clean_reviews)
SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(rating) AS average_rating,
       avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM d WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY product_id"""

CO_PURCHASE_PAIRS_SQL = f"""WITH {_OR},
items AS (SELECT DISTINCT order_id, product_id FROM clean_orders
          WHERE {_SALES} AND order_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT count(DISTINCT order_id) AS baskets FROM clean_orders WHERE {_SALES} AND order_id IS NOT NULL),
per AS (SELECT product_id, count(*) AS with_a FROM items GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
          FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, orders_together / baskets AS support,
       orders_together / with_a AS confidence_a_to_b
FROM pairs JOIN per ON per.product_id = pairs.product_a CROSS JOIN b"""


# Reference SQL (DuckDB dialect) for current-state tables and the reports built on them.
# Where the newest file holds differing copies of a key, any copy is a valid answer, so
# these are exact only on data without such copies.
_CUR = {
    "users": ("user_id", "email, signup_date, city, device"),
    "products": ("product_id", "product_name, category, price"),
    "inventory": ("product_id", "stock_level"),
}


def _current_cte(entity: str) -> str:
    key, cols = _CUR[entity]
    return (f"{entity}_current AS (SELECT {key}, {cols}, _source_file AS source_file FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _source_file DESC) AS _rn "
            f"FROM clean_{entity} WHERE {key} IS NOT NULL) WHERE _rn = 1)")


_FOLDER_DATE = "CAST(regexp_extract({c}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE)"

USERS_CURRENT_SQL = f"WITH {CLEAN_SQL['users']}, {_current_cte('users')} SELECT * FROM users_current"
PRODUCTS_CURRENT_SQL = f"WITH {CLEAN_SQL['products']}, {_current_cte('products')} SELECT * FROM products_current"
INVENTORY_CURRENT_SQL = f"""WITH {CLEAN_SQL['inventory']}, {_current_cte('inventory')}
SELECT product_id, stock_level, {_FOLDER_DATE.format(c='source_file')} AS snapshot_date, source_file
FROM inventory_current"""

_VERSION_ORDER = "_source_file, email NULLS FIRST, signup_date NULLS FIRST, city NULLS FIRST, device NULLS FIRST"
USERS_HISTORY_SQL = f"""WITH {CLEAN_SQL['users']},
r AS (SELECT DISTINCT user_id, email, signup_date, city, device, _source_file FROM clean_users
      WHERE user_id IS NOT NULL),
l AS (SELECT *, lag(struct_pack(email, signup_date, city, device)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY {_VERSION_ORDER})),
s AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(email, signup_date, city, device))
SELECT user_id, email, signup_date, city, device, {_FOLDER_DATE.format(c='_source_file')} AS valid_from,
       lead({_FOLDER_DATE.format(c='_source_file')}) OVER w AS valid_to,
       lead(_source_file) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY user_id ORDER BY {_VERSION_ORDER})"""

LOW_STOCK_PRODUCTS_SQL = f"""WITH {CLEAN_SQL['inventory']}, {CLEAN_SQL['products']},
{_current_cte('inventory')}, {_current_cte('products')}
SELECT i.product_id, p.product_name, p.category, i.stock_level,
       {_FOLDER_DATE.format(c='i.source_file')} AS snapshot_date
FROM inventory_current i JOIN products_current p ON i.product_id = p.product_id
WHERE i.stock_level >= 0 AND i.stock_level < 5"""

REVENUE_BY_CITY_SQL = f"""WITH {_OR}, {CLEAN_SQL['users']}, {_current_cte('users')}
SELECT u.city, sum(o.price) AS revenue, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.user_id) AS customers
FROM clean_orders o LEFT JOIN users_current u ON o.user_id = u.user_id
WHERE o.{_SALES.replace(' AND price', ' AND o.price')} GROUP BY u.city"""

ACTIVE_USERS_BY_DEVICE_SQL = f"""WITH {_EV}, {CLEAN_SQL['users']}, {_current_cte('users')}
SELECT CAST(year(e.event_time) AS INTEGER) AS year, CAST(month(e.event_time) AS INTEGER) AS month, u.device,
       count(DISTINCT e.user_id) AS monthly_active_users
FROM clean_events e LEFT JOIN users_current u ON e.user_id = u.user_id
WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL GROUP BY 1, 2, 3"""

PRICE_ANOMALIES_SQL = f"""WITH {_OR}, {CLEAN_SQL['products']}, {_current_cte('products')}
SELECT o.order_id, o.product_id, o.quantity, o.price, p.price AS list_price,
       o.price / o.quantity / p.price AS ratio
FROM clean_orders o JOIN products_current p ON o.product_id = p.product_id
WHERE o.quantity > 0 AND o.price > 0 AND p.price > 0
  AND (o.price / o.quantity / p.price < 0.5 OR o.price / o.quantity / p.price > 1.5)"""

INVENTORY_DAYS_OF_COVER_SQL = f"""WITH {_OR}, {CLEAN_SQL['inventory']}, {_current_cte('inventory')},
s AS (SELECT product_id, quantity, CAST(order_date AS DATE) AS d FROM clean_orders
      WHERE {_SALES} AND quantity > 0 AND order_date IS NOT NULL),
w AS (SELECT product_id, sum(quantity) AS units FROM s
      WHERE d > (SELECT max(d) FROM s) - INTERVAL 28 DAY GROUP BY 1)
SELECT i.product_id, i.stock_level, CAST(coalesce(w.units, 0) AS BIGINT) AS units_sold,
       coalesce(w.units, 0) / 28.0 AS daily_rate,
       CASE WHEN coalesce(w.units, 0) > 0 THEN i.stock_level / (w.units / 28.0) END AS days_of_cover
FROM inventory_current i LEFT JOIN w ON i.product_id = w.product_id WHERE i.stock_level >= 0"""

TIME_TO_FIRST_PURCHASE_SQL = f"""WITH {_OR}, {CLEAN_SQL['users']}, {_current_cte('users')}, {FIRST_PURCHASE_CTE},
u AS (SELECT u.user_id, year(u.signup_date) AS y, month(u.signup_date) AS m,
             fp.first_purchase_date - CAST(u.signup_date AS DATE) AS days
      FROM users_current u LEFT JOIN first_purchase fp ON u.user_id = fp.user_id
      WHERE u.signup_date IS NOT NULL)
SELECT CAST(y AS INTEGER) AS signup_year, CAST(m AS INTEGER) AS signup_month, count(*) AS users,
       count(days) AS buyers, count(days) / count(*) AS conversion_rate,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM u GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH p AS ({gold.PRODUCT_PERFORMANCE_SQL}),
r AS (SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(total_revenue, 2) DESC,
             product_id, product_name NULLS LAST) AS revenue_rank, product_id, product_name, total_revenue
      FROM p WHERE category IS NOT NULL)
SELECT category, CAST(revenue_rank AS INTEGER) AS revenue_rank, product_id, product_name, total_revenue
FROM r WHERE revenue_rank <= 3"""

_CAT_LINES = f"""cat_lines AS (
  SELECT o.order_id, o.user_id, o.price, o.order_date, p.category
  FROM clean_orders o JOIN clean_products p ON o.product_id = p.product_id
  WHERE o.status = 'completed' AND o.price > 0 AND p.category IS NOT NULL)"""

CATEGORY_MONTH_PIVOT_SQL = f"""WITH {_OR}, {CLEAN_SQL['products']}, {_CAT_LINES}
SELECT category, CAST(year(order_date) AS INTEGER) AS year,
       {", ".join(f"sum(price) FILTER (WHERE month(order_date) = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM cat_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

SALES_CUBE_CATEGORY_MONTH_SQL = f"""WITH {_OR}, {CLEAN_SQL['products']}, {_CAT_LINES},
l AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM cat_lines)
SELECT 'category_month' AS grouping_level, category, month, sum(price) AS revenue,
       count(DISTINCT order_id) AS orders FROM l GROUP BY category, month
UNION ALL SELECT 'category', category, NULL, sum(price), count(DISTINCT order_id) FROM l GROUP BY category
UNION ALL SELECT 'month', NULL, month, sum(price), count(DISTINCT order_id) FROM l GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, sum(price), count(DISTINCT order_id) FROM l"""

CUSTOMER_360_SQL = f"""WITH {_OR}, {_EV}, {CLEAN_SQL['users']}, {CLEAN_SQL['reviews']}, {_current_cte('users')},
clv AS (SELECT user_id, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
               max(CAST(order_date AS DATE)) AS last_order_date
        FROM clean_orders WHERE {_SALES} AND user_id IS NOT NULL GROUP BY 1),
ev AS (SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
              max(event_time) AS last_event_time
       FROM clean_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1),
rv AS (SELECT user_id, count(*) AS reviews, avg(rating) AS average_rating
       FROM (SELECT DISTINCT review_id, user_id, product_id, rating FROM clean_reviews)
       WHERE user_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT u.user_id, u.email, u.city, u.device, u.signup_date, coalesce(clv.orders, 0) AS orders, clv.revenue,
       clv.last_order_date, coalesce(ev.events, 0) AS events, coalesce(ev.sessions, 0) AS sessions,
       ev.last_event_time, coalesce(rv.reviews, 0) AS reviews, rv.average_rating
FROM users_current u LEFT JOIN clv ON u.user_id = clv.user_id LEFT JOIN ev ON u.user_id = ev.user_id
LEFT JOIN rv ON u.user_id = rv.user_id"""

FUNNEL_REACH_BY_CATEGORY_SQL = f"""WITH {_EV}, {CLEAN_SQL['products']}, {_current_cte('products')}, {_ACT},
e AS (SELECT a.user_id, a.event_type, p.category FROM active a LEFT JOIN products_current p
      ON a.product_id = p.product_id),
cats AS (SELECT DISTINCT category FROM e),
steps(step, event_type) AS (VALUES {", ".join(f"({i + 1}, '{s}')" for i, s in enumerate(_STEPS))})
SELECT c.category, CAST(s.step AS INTEGER) AS step, s.event_type,
       count(DISTINCT e.user_id) AS users
FROM cats c CROSS JOIN steps s
LEFT JOIN e ON e.category IS NOT DISTINCT FROM c.category AND e.event_type = s.event_type
GROUP BY 1, 2, 3"""

QUALITY_EVENTS_INT_IDS_SQL = "WITH " + silver_sql.CLEAN_EVENTS_INT_IDS_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({pred}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS failed FROM clean_events_int_ids"
    for name, pred in quality.EVENT_INT_ID_RULES.items())

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""WITH {_EV}
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM clean_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

DEDUP_EVENTS_SQL = f"""WITH {_EV}
SELECT event_id, arg_min(user_id, _source_file) AS user_id, arg_min(product_id, _source_file) AS product_id,
       arg_min(session_id, _source_file) AS session_id, arg_min(event_time, _source_file) AS event_time,
       arg_min(event_type, _source_file) AS event_type
FROM clean_events WHERE event_id IS NOT NULL GROUP BY event_id"""

DAILY_PURCHASE_CONVERSION_SQL = f"""WITH {_EV}, {_ACT}
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') / count(DISTINCT user_id) AS conversion_rate
FROM active GROUP BY 1"""
