"""Gold sales aggregates over Silver purchases.

Every aggregate is a plain ``GROUP BY`` on low-cardinality keys (hour or
window, category, product, user), which Spark runs as a partial aggregate in
each task followed by a final aggregate after the shuffle: a hot user or
category is collapsed to one row per task before anything moves. Revenue is
summed exactly (see :mod:`cartwheel.functions.money`). Distinct counts are
HyperLogLog++ estimates by default, or exact on request; an exact distinct
count is planned as a two-level aggregate on (key, value) then key, which is
also collapsed before the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import as_takings, exact_sum, merge_money, merge_takings, money_parts, takings_parts
from cartwheel.functions.ranking import rank_top
from cartwheel.functions.times import feed_time_text
from cartwheel.sources.schemas import PURCHASE

# Relative standard error of the distinct-count estimates.
DEFAULT_RSD = 0.05
WINDOW_WIDTH = "10 minutes"


def product_order() -> list[Column]:
    """Order of the top products: revenue (NaN first, as Spark sorts it), then ids."""
    return [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_first(), F.col("category").asc_nulls_first()]


def user_order() -> list[Column]:
    """Order of the top users: spend, then ids."""
    return [F.col("total_spend").desc(), F.col("user_id").asc_nulls_first()]


def purchases_only(silver: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``purchase`` (case and spaces count)."""
    return silver.where(F.col("event_type") == F.lit(PURCHASE))


def distinct_count(col: str, exact: bool, rsd: float = DEFAULT_RSD) -> Column:
    """Distinct non-null values: exact, or a HyperLogLog++ estimate."""
    return F.count_distinct(F.col(col)) if exact else F.approx_count_distinct(col, rsd)


def hourly_category_sales(purchases: DataFrame, exact: bool = False,
                          rsd: float = DEFAULT_RSD) -> DataFrame:
    """Revenue, transactions and distinct buyers per UTC hour and category.

    Purchases without a time form one group with null hour bounds. ``rsd``
    is the relative standard error of the buyer estimate.
    """
    return purchases.groupBy(
        F.date_trunc("hour", "event_timestamp").alias("hour_start"), F.col("category"),
    ).agg(
        exact_sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        distinct_count("user_id", exact, rsd).alias("unique_buyers"),
    ).select(
        "hour_start",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        "category", "total_revenue", "total_transactions", "unique_buyers",
    )


def product_sales(purchases: DataFrame) -> DataFrame:
    """Revenue and units (purchase rows) per product and category."""
    return purchases.groupBy("product_id", "category").agg(
        exact_sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("units_sold"),
    )


def user_stats(purchases: DataFrame, exact: bool = False, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Spend, purchase count and distinct sessions with a purchase, per user.

    ``rsd`` is the relative standard error of the session estimate.
    """
    return purchases.groupBy("user_id").agg(
        exact_sum("price").alias("total_spend"),
        F.count(F.lit(1)).alias("purchase_count"),
        distinct_count("session_id", exact, rsd).alias("session_count"),
    )


def window_sales(purchases: DataFrame, width: str = WINDOW_WIDTH,
                 with_buyers: bool = False, exact: bool = False) -> DataFrame:
    """Sales per tumbling event-time window and category, open windows included.

    Purchases without a time fall in no window. The window start is named
    ``hour_start`` as in the hourly table.
    """
    aggs = [exact_sum("price").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_transactions")]
    if with_buyers:
        aggs.append(distinct_count("user_id", exact).alias("unique_buyers"))
    grouped = purchases.where(F.col("event_timestamp").isNotNull()).groupBy(
        F.window("event_timestamp", width).alias("w"), F.col("category")).agg(*aggs)
    cols = [F.col("w.start").alias("hour_start")]
    if with_buyers:
        cols.append(F.col("w.end").alias("hour_end"))
    cols += ["category", "total_revenue", "total_transactions"]
    if with_buyers:
        cols.append("unique_buyers")
    return grouped.select(*cols)


def approx_buyers(purchases: DataFrame, rsd: float = DEFAULT_RSD,
                  tolerance: float = 0.15, small: int = 20, small_slack: int = 2) -> DataFrame:
    """Estimated and exact distinct buyers per category, with a bound check.

    ``within_bound`` holds when the estimate is within ``tolerance`` of the
    exact count, or within ``small_slack`` when the exact count is below
    ``small``. Both counts are taken over distinct (category, buyer) pairs, so
    sketches are only merged per category.
    """
    counted = purchases.select("category", "user_id").distinct().groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_buyers"),
        F.count("user_id").alias("exact_buyers"),
    )
    diff = F.abs(F.col("approx_buyers") - F.col("exact_buyers"))
    bound = F.when(F.col("exact_buyers") < small, diff <= small_slack) \
        .otherwise(diff <= F.col("exact_buyers") * F.lit(tolerance))
    return counted.select("category", "approx_buyers", "exact_buyers", bound.alias("within_bound"))


def purchase_feed_rows(purchases: DataFrame) -> DataFrame:
    """Purchases -> the four-column dashboard feed, event time as text."""
    return purchases.select(
        feed_time_text("event_timestamp").alias("event_timestamp"),
        "category", "price", "user_id",
    )


def top_products(purchases: DataFrame, k: int = 20) -> DataFrame:
    """Products ranked by revenue (NaN first), then product id and category."""
    return rank_top(product_sales(purchases), product_order(), k)


def top_users(purchases: DataFrame, k: int = 20, exact: bool = False) -> DataFrame:
    """Users ranked by spend (NaN first), then user id."""
    return rank_top(user_stats(purchases, exact), user_order(), k)


def latest_windows(purchases: DataFrame, k: int = 20, width: str = WINDOW_WIDTH) -> DataFrame:
    """The newest ``k`` window-category rows, newest first, then by revenue."""
    return rank_top(window_sales(purchases, width), [
        F.col("hour_start").desc(), F.col("total_revenue").desc(),
        F.col("category").asc_nulls_first()], k)


def session_summary(silver: DataFrame) -> DataFrame:
    """Per-session events, purchases, revenue and first and last event time.

    Two aggregation levels: per (session, user), where every aggregate has a
    fixed-width buffer so Spark hash-aggregates all of Silver, then per
    session over those few rows, where the smallest user id is taken.
    """
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    purchase_price = F.when(is_purchase, F.col("price"))
    per_user = silver.where(F.col("session_id").isNotNull()).groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(is_purchase, F.lit(False))).alias("purchases"),
        *money_parts(purchase_price),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    return per_user.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(merge_money(), F.lit(0.0)).alias("revenue"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
    )


def revenue_reconcile(purchases: DataFrame) -> DataFrame:
    """One row checking that the Gold aggregates account for the same revenue.

    NaN prices are left out of every sum; any other price counts, however
    large. Purchases are summed by the keys of each Gold result and then over
    all its rows, so a purchase that a grouping loses or repeats shows.
    """
    keys = {"hourly_revenue": [F.date_trunc("hour", "event_timestamp").alias("hour_start"), F.col("category")],
            "product_revenue": ["product_id", "category"], "user_revenue": ["user_id"]}
    row = purchases.agg(as_takings(*takings_parts("price")).alias("purchase_revenue"))
    for name, grouping in keys.items():
        per_group = purchases.groupBy(*grouping).agg(*takings_parts("price"))
        row = row.withColumn(name, per_group.select(merge_takings()).scalar())

    def same(name: str) -> Column:
        # A double holds no cents of very large totals.
        first, other = F.col("purchase_revenue"), F.col(name)
        return (first == other) | (F.abs(first - other) <= F.greatest(F.lit(0.005), F.abs(first) * F.lit(1e-15)))

    return row.withColumn("consistent", same("hourly_revenue") & same("product_revenue") & same("user_revenue"))


def late_purchases(silver: DataFrame, width: str = WINDOW_WIDTH, delay_minutes: int = 10) -> DataFrame:
    """Purchases that arrive after their window has closed, which the Gold stream leaves out.

    Silver's ``processed_at`` marks the micro-batch that wrote a row. At its
    start, the watermark is the greatest purchase time of all earlier
    micro-batches less the delay, and windows that end at or before it are
    closed. This holds for a stream that has appended all closed windows
    before the next micro-batch begins.

    The running maximum over batches is computed in two distributed levels:
    per day (one row per day, ordered in a tiny window) and then within each
    day's batches, so no single task sees the whole stream history.
    """
    purchases = purchases_only(silver).where(F.col("event_timestamp").isNotNull() & F.col("processed_at").isNotNull())
    per_batch = purchases.groupBy("processed_at").agg(F.max("event_timestamp").alias("latest")) \
        .withColumn("day", F.to_date("processed_at"))

    def before(order: Window) -> Window:
        return order.rowsBetween(Window.unboundedPreceding, -1)

    per_day = per_batch.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", F.max("latest").over(before(Window.orderBy("day"))).alias("days_before"))
    earlier = F.max("latest").over(before(Window.partitionBy("day").orderBy("processed_at")))
    marks = per_batch.join(per_day, "day").select(
        "processed_at", (F.greatest("days_before", earlier) - F.make_dt_interval(mins=F.lit(delay_minutes))).alias("watermark"))
    window = F.window("event_timestamp", width)
    return purchases.join(marks, "processed_at").select(
        "event_id", "processed_at", "event_timestamp", "user_id", "category", "price",
        window.start.alias("window_start"), window.end.alias("window_end"), "watermark",
    ).where(F.col("window_end") <= F.col("watermark"))


def category_funnel(silver: DataFrame) -> DataFrame:
    """Shopping funnel per UTC event day and category: view, cart, purchase.

    Counts events of each type and the distinct sessions that reached each
    step, with step-to-step rates (null when the earlier step is empty).
    Rows without a time form a null day; a null category is its own group.

    Planned as two aggregation levels -- per session, then per day and
    category -- so the three distinct-session counts need no row expansion
    and a session with very many events is collapsed inside each task first.
    """
    kind = F.col("event_type")
    per_session = silver.groupBy(
        F.to_date("event_timestamp").alias("event_date"), "category", "session_id",
    ).agg(
        F.count_if(kind == "view_item").alias("v"),
        F.count_if(kind == "add_to_cart").alias("c"),
        F.count_if(kind == PURCHASE).alias("p"),
    )
    has_session = F.col("session_id").isNotNull()
    funnel = per_session.groupBy("event_date", "category").agg(
        F.sum("v").alias("views"), F.sum("c").alias("carts"), F.sum("p").alias("purchases"),
        F.count_if(has_session & (F.col("v") > 0)).alias("viewing_sessions"),
        F.count_if(has_session & (F.col("c") > 0)).alias("carting_sessions"),
        F.count_if(has_session & (F.col("p") > 0)).alias("buying_sessions"),
    )

    def rate(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return funnel.select(
        "event_date", "category", "views", "carts", "purchases",
        "viewing_sessions", "carting_sessions", "buying_sessions",
        rate("carts", "views").alias("view_to_cart"),
        rate("purchases", "carts").alias("cart_to_purchase"),
    )


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Per session and product with an ``add_to_cart`` and no purchase: user, last time added and highest price.

    One aggregate finds both, so adds and purchases never meet in a join.
    """
    added = F.col("event_type") == F.lit("add_to_cart")
    rows = silver.where("session_id is not null and product_id is not null and event_type in ('add_to_cart', 'purchase')")
    return rows.groupBy("session_id", "product_id").agg(
        F.min(F.when(added, F.col("user_id"))).alias("user_id"), F.max(F.when(added, F.col("event_timestamp"))).alias("last_added_at"),
        F.max(F.when(added, F.col("price"))).alias("price"), F.bool_and(added).alias("abandoned")).where("abandoned").drop("abandoned")


def customer_retention(silver: DataFrame) -> DataFrame:
    """Weekly buyer cohorts: who first bought in a week, and how many of them buy again later, for how much.

    Weeks begin on Monday, UTC. Purchases without a user or time are left out.
    Purchases are summed per buyer and week, and a buyer's cohort is then the
    first of those few weeks, so purchases are neither sorted nor joined.
    """
    dated = purchases_only(silver).where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    weeks = dated.groupBy("user_id", F.to_date(F.date_trunc("week", "event_timestamp")).alias("week")).agg(*money_parts("price"))
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    number = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    figures = cohorts.groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_buyers"), merge_money().alias("revenue"))
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_week"))
    return figures.select("cohort_week", "week_number", size.alias("cohort_size"), "active_buyers", "revenue")
