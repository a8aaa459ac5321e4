"""Sales metrics over cleaned order lines.

Revenue is the sum of the order lines' ``price`` (the line amount), never
price times quantity.  Joins to the catalogue are left unhinted: adaptive
execution broadcasts the catalogue when its shuffled size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def completed(orders: DataFrame) -> DataFrame:
    """Order lines with status exactly 'completed'."""
    return orders.filter(F.col("status") == "completed")


def sales_lines(orders: DataFrame) -> DataFrame:
    """Completed order lines with a positive price: the basis of revenue figures."""
    return completed(orders).filter(F.col("price") > 0)


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per catalogue row group (product_id, product_name, category).

    Lines pair with every catalogue row of the same id, so a product row
    delivered twice doubles its sums but not its distinct order count.  Lines
    are summed per product before they meet the catalogue, so a best seller is
    one row in the join.
    """
    sold = (sales_lines(orders).filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("price").alias("revenue"),
                 F.avg("price").alias("average_selling_price")))
    catalogue = (products.filter(F.col("product_id").isNotNull())
                 .groupBy("product_id", "product_name", "category").agg(F.count(F.lit(1)).alias("copies")))
    return sold.join(catalogue, "product_id").select(
        "product_id", "product_name", "category", "total_orders",
        (F.col("quantity") * F.col("copies")).alias("total_quantity_sold"),
        (F.col("revenue") * F.col("copies")).alias("total_revenue"), "average_selling_price")


def _category_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    lines = sales_lines(orders).select("order_id", "user_id", "product_id", "quantity", "price",
                                       "order_date")
    catalogue = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    return lines.join(catalogue, "product_id")


def category_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category; distinct orders and customers are counted per category."""
    return (_category_lines(orders, products)
            .groupBy("category")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity_sold"),
                 F.sum("price").alias("total_revenue"),
                 F.count_distinct("user_id").alias("unique_customers")))


def first_purchase(orders: DataFrame) -> DataFrame:
    """Each buyer's earliest completed order date (any price); NULL if none is dated."""
    return (completed(orders).filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(F.to_date("order_date")).alias("first_purchase_date")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct buyers per (first-purchase month, activity month), NULL months included.

    Lines are reduced to distinct (user, activity month) before joining the
    one-row-per-user cohorts, so the join sees each user once per month.
    """
    d = F.col("order_date")
    activity = (completed(orders).filter(F.col("user_id").isNotNull())
                .select("user_id", F.year(d).alias("activity_year"), F.month(d).alias("activity_month"))
                .distinct())
    cohorts = first_purchase(orders).select(
        "user_id",
        F.year("first_purchase_date").alias("cohort_year"),
        F.month("first_purchase_date").alias("cohort_month"))
    return (activity.join(cohorts, "user_id")
            .groupBy("cohort_year", "cohort_month", "activity_year", "activity_month")
            .agg(F.count_distinct("user_id").alias("retained_users")))


def cohort_retention_rates(orders: DataFrame) -> DataFrame:
    """Retention as shares of each dated cohort, by months since the first purchase."""
    cells = cohort_retention(orders).dropna(
        subset=["cohort_year", "cohort_month", "activity_year", "activity_month"])
    sizes = (first_purchase(orders).filter(F.col("first_purchase_date").isNotNull())
             .groupBy(F.year("first_purchase_date").alias("cohort_year"),
                      F.month("first_purchase_date").alias("cohort_month"))
             .agg(F.count_distinct("user_id").alias("cohort_size")))
    months = ((F.col("activity_year") * 12 + F.col("activity_month"))
              - (F.col("cohort_year") * 12 + F.col("cohort_month")))
    return (cells.join(sizes, ["cohort_year", "cohort_month"])
            .select("cohort_year", "cohort_month", months.cast("int").alias("months_since"),
                    "cohort_size", "retained_users",
                    (F.col("retained_users") / F.col("cohort_size")).alias("retention_rate")))


def _kpi_aggs() -> list[Column]:
    return [F.sum("price").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("user_id").alias("unique_customers")]


def _with_aov(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "average_order_value",
        F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders")))


_PERIODS = {
    "day": lambda d: F.to_date(d),
    "week": lambda d: F.to_date(F.date_trunc("week", d)),
    "month": lambda d: F.trunc(F.to_date(d), "month"),
}


def sales_kpis(orders: DataFrame, grain: str | None = None) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value.

    ``grain`` None gives exactly one row; 'day', 'week' (ISO, Monday start)
    or 'month' give one row per period, undated lines forming a NULL period.
    """
    lines = sales_lines(orders)
    if grain is None:
        return _with_aov(lines.agg(*_kpi_aggs()))
    period = _PERIODS[grain](F.col("order_date")).alias("period")
    return _with_aov(lines.groupBy(period).agg(*_kpi_aggs()))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue, first and last order dates, average order value."""
    return (sales_lines(orders).filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("price").alias("revenue"),
                 F.min(F.to_date("order_date")).alias("first_order_date"),
                 F.max(F.to_date("order_date")).alias("last_order_date"))
            .withColumn("average_order_value",
                        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders"))))


def revenue_by_city(orders: DataFrame, users_current: DataFrame) -> DataFrame:
    """Revenue, orders and customers per current customer city (NULL when unknown)."""
    lines = sales_lines(orders).select("order_id", "user_id", "price")
    cities = users_current.select("user_id", "city")
    return (lines.join(cities, "user_id", "left")
            .groupBy("city")
            .agg(F.sum("price").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("user_id").alias("customers")))


def top_products_per_category(performance: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best sellers by revenue (rounded to cents) within each category.

    Per-category ranking runs in a window partitioned by category over the
    product-level table, which holds one row per catalogue group.
    """
    from pyspark.sql import Window
    order = Window.partitionBy("category").orderBy(
        F.round("total_revenue", 2).desc(), F.col("product_id").asc(),
        F.col("product_name").asc_nulls_last())
    return (performance.filter(F.col("category").isNotNull())
            .withColumn("revenue_rank", F.row_number().over(order))
            .filter(F.col("revenue_rank") <= top)
            .select("category", "revenue_rank", "product_id", "product_name", "total_revenue"))


def category_month_pivot(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, year) with one column per calendar month m01..m12."""
    lines = _category_lines(orders, products).filter(F.col("order_date").isNotNull())
    months = [f"m{m:02d}" for m in range(1, 13)]
    return (lines.withColumn("year", F.year("order_date"))
            .withColumn("_m", F.format_string("m%02d", F.month("order_date")))
            .groupBy("category", "year")
            .pivot("_m", months)
            .agg(F.sum("price")))


def sales_cube_category_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct orders at four grouping levels of (category, month).

    The total row is there even when nothing was sold.
    """
    lines = _category_lines(orders, products).withColumn(
        "month", F.trunc(F.to_date("order_date"), "month"))
    level = (F.when(F.grouping_id() == 0, "category_month")
             .when(F.grouping_id() == 1, "category")
             .when(F.grouping_id() == 2, "month")
             .otherwise("total"))
    cube = (lines.cube("category", "month")
            .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders"),
                 level.alias("grouping_level"))
            .select("grouping_level", "category", "month", "revenue", "orders"))
    nothing_sold = orders.sparkSession.createDataFrame([("total", None, None, None, 0)], cube.schema)
    return (cube.unionByName(nothing_sold).groupBy("grouping_level", "category", "month")
            .agg(F.max("revenue").alias("revenue"), F.max("orders").alias("orders")))


def price_anomalies(orders: DataFrame, products_current: DataFrame,
                    low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Lines whose unit price is below ``low`` or above ``high`` times the current list price."""
    lines = orders.filter((F.col("quantity") > 0) & (F.col("price") > 0)).select(
        "order_id", "product_id", "quantity", "price")
    listed = products_current.filter(F.col("price") > 0).select(
        "product_id", F.col("price").alias("list_price"))
    ratio = F.col("price") / F.col("quantity") / F.col("list_price")
    return (lines.join(listed, "product_id")
            .withColumn("ratio", ratio)
            .filter((F.col("ratio") < low) | (F.col("ratio") > high))
            .select("order_id", "product_id", "quantity", "price", "list_price", "ratio"))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Lines, distinct orders and positive line value per status, flagging unknown statuses."""
    allowed = F.coalesce(F.col("status").isin("completed", "cancelled", "pending"), F.lit(False))
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(F.when(F.col("price") > 0, F.col("price"))).alias("line_value"))
            .withColumn("allowed", allowed))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Attempts, successes, success rate and collected amount per payment method."""
    ok = F.col("payment_status") == "success"
    return (payments.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok).alias("successful"),
                 F.sum(F.when(ok, F.col("amount"))).alias("success_amount"))
            .select("payment_method", "attempts", "successful",
                    (F.col("successful") / F.col("attempts")).alias("success_rate"),
                    "success_amount"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Sum of line prices per non-NULL order id; a line delivered twice counts once."""
    return (orders.distinct().filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum("price").alias("order_total"), F.lit(True).alias("has_lines")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Classify each order id as match, mismatch, unpaid or orphan_payment.

    Both sides are reduced to one row per order id before the full outer
    join, so the join is one-to-one whatever the number of lines or attempts.
    """
    # Other attempts only show that the order id exists, so all of an order's become one row.
    counts = (F.col("payment_status") == "success") & F.col("amount").isNotNull()
    details = [F.when(counts, F.col(c)).alias(c) for c in payments.columns if c not in ("order_id", "payment_status")]
    paid = (payments.filter(F.col("order_id").isNotNull()).select("order_id", *details).distinct()
            .groupBy("order_id").agg(F.sum("amount").alias("paid_amount")))
    joined = order_totals(orders).join(paid, "order_id", "full")
    difference = F.col("paid_amount") - F.col("order_total")
    outcome = (F.when(F.col("has_lines").isNull(), "orphan_payment")
               .when(F.col("paid_amount").isNull(), "unpaid")
               # Cent amounts differ by exact multiples of 0.01; the epsilon absorbs
               # binary floating-point error at the boundary (100.00 - 99.99).
               .when(difference.isNotNull() & (F.abs(difference) <= tolerance + 1e-9), "match")
               .otherwise("mismatch"))
    return joined.select("order_id", "order_total", "paid_amount", difference.alias("difference"),
                         outcome.alias("reconciliation"))


def inventory_days_of_cover(inventory_current: DataFrame, orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Units sold per stocked product over the last ``window_days`` sales dates and days of cover."""
    lines = (sales_lines(orders)
             .filter((F.col("quantity") > 0) & F.col("order_date").isNotNull())
             .select("product_id", "quantity", F.to_date("order_date").alias("d")))
    last = lines.agg(F.max("d")).scalar()
    recent = (lines.filter(F.col("d") > F.date_sub(last, window_days))
              .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    stock = inventory_current.filter(F.col("stock_level") >= 0).select("product_id", "stock_level")
    rate = F.col("units_sold") / F.lit(float(window_days))
    return (stock.join(recent, "product_id", "left")
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
            .withColumn("daily_rate", rate)
            .withColumn("days_of_cover",
                        F.when(F.col("units_sold") > 0, F.col("stock_level") / F.col("daily_rate")))
            .select("product_id", "stock_level", "units_sold", "daily_rate", "days_of_cover"))


def low_stock_products(inventory_current: DataFrame, products_current: DataFrame,
                       threshold: int = 5) -> DataFrame:
    """Catalogue products whose latest stock is at least 0 and below ``threshold``."""
    stock = inventory_current.filter((F.col("stock_level") >= 0) & (F.col("stock_level") < threshold))
    return (stock.join(products_current.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", "stock_level", "snapshot_date"))


def time_to_first_purchase(users_current: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month: users, buyers, conversion and exact median days to first purchase.

    The median is found from a histogram of day differences per cohort, whose
    size is bounded by cohorts times distinct day counts, not by users.
    """
    from pyspark.sql import Window
    users = users_current.filter(F.col("signup_date").isNotNull()).select(
        "user_id", F.year("signup_date").alias("signup_year"),
        F.month("signup_date").alias("signup_month"),
        F.to_date("signup_date").alias("signup_day"))
    buyers = first_purchase(orders).filter(F.col("first_purchase_date").isNotNull())
    joined = users.join(buyers, "user_id", "left").withColumn(
        "days", F.datediff("first_purchase_date", "signup_day"))
    cohort = ["signup_year", "signup_month"]
    counts = joined.groupBy(*cohort).agg(F.count(F.lit(1)).alias("users"),
                                         F.count("days").alias("buyers"))
    hist = joined.filter(F.col("days").isNotNull()).groupBy(*cohort, "days").agg(
        F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy(*cohort).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*cohort)
    medians = (hist.withColumn("_cum", F.sum("n").over(running))
               .withColumn("_all", F.sum("n").over(total))
               .filter(F.col("_cum") * 2 >= F.col("_all"))
               .groupBy(*cohort).agg(F.min("days").alias("median_days")))
    return (counts.join(medians, cohort, "left")
            .select(*cohort, "users", "buyers", (F.col("buyers") / F.col("users")).alias("conversion_rate"),
                    F.col("median_days").cast("int").alias("median_days")))
