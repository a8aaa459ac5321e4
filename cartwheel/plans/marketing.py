"""Jobs on storefront visits: what channels are worth, and whether purchases were tracked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import attribution
from cartwheel.operators.cleaning import CLEAN_SQL, clean_visits
from cartwheel.plans.inputs import cleaned
from cartwheel.sources.raw import RAW_COLUMNS, read_raw


def channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue credited to the channels of the visits in the 30 days before each order."""
    return attribution.channel_attribution(cleaned(spark, source_dir, "orders"), cleaned(spark, source_dir, "visits"))


def purchase_tracking_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases reported by the web tracker against the order lines: lost, repeated, wrong or matching."""
    orders = cleaned(spark, source_dir, "orders")
    visits = clean_visits(read_raw(spark, source_dir, "visits").select(*RAW_COLUMNS["visits"]).distinct())
    return attribution.purchase_tracking_audit(orders, visits)


# Reference SQL (DuckDB dialect), over the raw tables.

CHANNEL_ATTRIBUTION_SQL = f"""WITH {CLEAN_SQL['orders']}, {CLEAN_SQL['visits']},
placed AS (SELECT order_id, user_id, sum(price) AS revenue, min(order_date) AS ordered_at FROM clean_orders
           WHERE status = 'completed' AND price > 0 AND order_id IS NOT NULL AND user_id IS NOT NULL
             AND order_date IS NOT NULL GROUP BY order_id, user_id),
v AS (SELECT DISTINCT visit_id, user_id, visit_time, channel FROM clean_visits),
touch AS (SELECT p.*, v.channel, v.visit_time, count(v.visit_time) OVER (PARTITION BY p.order_id, p.user_id) AS n
          FROM placed p LEFT JOIN v ON v.user_id = p.user_id
            AND v.visit_time BETWEEN p.ordered_at - INTERVAL 30 DAY AND p.ordered_at)
SELECT CASE WHEN n = 0 THEN 'untracked' ELSE channel END AS channel, count(visit_time) AS touches,
       sum(1.0 / greatest(n, 1)) AS attributed_orders, sum(revenue / greatest(n, 1)) AS attributed_revenue
FROM touch GROUP BY 1"""

PURCHASE_TRACKING_AUDIT_SQL = f"""WITH {CLEAN_SQL['orders']},
raw_visits_once AS (SELECT DISTINCT {', '.join(RAW_COLUMNS['visits'])} FROM raw_visits WHERE order_id IS NOT NULL),
t AS (SELECT order_id, count(*) AS n, sum(TRY_CAST(trim(order_amount, ' ' || chr(9)) AS DOUBLE)) AS tracked_amount
      FROM raw_visits_once GROUP BY 1),
l AS (SELECT DISTINCT order_id, user_id, product_id, quantity, price, order_date, status FROM clean_orders),
o AS (SELECT order_id, sum(price) AS order_total FROM l WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.order_id, t.order_id) AS order_id, order_total, coalesce(n, 0) AS tracked_purchases, tracked_amount,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN n IS NULL THEN 'untracked' WHEN n > 1 THEN 'repeated'
            WHEN round(order_total, 2) = round(tracked_amount, 2) THEN 'match' ELSE 'mismatch' END AS outcome
FROM o FULL OUTER JOIN t ON o.order_id = t.order_id"""
