"""Gold aggregates, top-k, quality rules and live figures on hand-built rows."""

import datetime as dt
import math

from cartwheel.operators import live, sales
from cartwheel.sources.schemas import FEED_WITH_BATCH_SCHEMA, SILVER_SCHEMA

T0 = dt.datetime(2026, 4, 3, 10, 0)


def silver(spark, rows):
    full = [(eid, ts, user, sess, kind, prod, cat, price, "web", T0) for
            (eid, ts, user, sess, kind, prod, cat, price) in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


ROWS = [
    ("1", at(1), "u1", "s1", "purchase", "P1", "Books", 0.1),
    ("2", at(2), "u1", "s1", "purchase", "P1", "Books", 0.2),
    ("3", at(65), "u2", "s2", "purchase", "P2", "Home", 10.0),
    ("4", at(66), "u2", "s3", "purchase", "P2", "Home", 5.0),
    ("5", None, "u3", "s4", "purchase", "P3", None, 1.0),
    ("6", at(3), "u1", "s1", "view_item", "P1", "Books", 0.0),
    ("7", at(4), " u1", "s1", "Purchase", "P1", "Books", 99.0),
    ("8", at(5), None, None, "purchase", "P4", "Beauty", float("nan")),
]


def test_hourly_sales_sum_exactly_and_keep_null_time_group(spark):
    p = sales.purchases_only(silver(spark, ROWS))
    out = {(r.hour_start, r.category): r for r in sales.hourly_category_sales(p, exact=True).collect()}
    books = out[(T0, "Books")]
    assert books.total_revenue == 0.3 and books.total_transactions == 2 and books.unique_buyers == 1
    assert books.hour_end == T0 + dt.timedelta(hours=1)
    assert out[(T0 + dt.timedelta(hours=1), "Home")].total_revenue == 15.0
    assert out[(None, None)].total_transactions == 1 and out[(None, None)].hour_end is None
    assert math.isnan(out[(T0, "Beauty")].total_revenue) and out[(T0, "Beauty")].unique_buyers == 0


def test_user_stats_count_purchase_sessions_and_padded_ids_apart(spark):
    p = sales.purchases_only(silver(spark, ROWS))
    out = {r.user_id: r for r in sales.user_stats(p, exact=True).collect()}
    assert (out["u2"].purchase_count, out["u2"].session_count, out["u2"].total_spend) == (2, 2, 15.0)
    assert " u1" not in out and out["u1"].purchase_count == 2
    assert out[None].session_count == 0


def test_window_sales_leave_out_null_times(spark):
    p = sales.purchases_only(silver(spark, ROWS))
    out = sales.window_sales(p).collect()
    assert all(r.hour_start is not None for r in out)
    assert sum(r.total_transactions for r in out) == 5


def test_top_products_rank_nan_first_then_ties_by_id(spark):
    rows = [(str(i), at(i), "u", "s", "purchase", pid, "C", price)
            for i, (pid, price) in enumerate([("B", 5.0), ("A", 5.0), ("C", float("nan")), (None, 5.0), ("D", 1.0)])]
    top = sales.top_products(sales.purchases_only(silver(spark, rows)), k=4).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4]
    assert [r.product_id for r in top] == ["C", None, "A", "B"]


def test_reconcile_is_consistent(spark):
    p = sales.purchases_only(silver(spark, ROWS))
    row = sales.revenue_reconcile(p).collect()[0]
    assert row.consistent and row.purchase_revenue == 16.3


def test_session_summary(spark):
    out = {r.session_id: r for r in sales.session_summary(silver(spark, ROWS)).collect()}
    s1 = out["s1"]
    assert (s1.events, s1.purchases, s1.revenue, s1.user_id) == (4, 2, 0.3, " u1")
    assert s1.first_event_at == at(1) and s1.last_event_at == at(4)
    assert None not in out


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_WITH_BATCH_SCHEMA)


FEED = [("2026-04-03 10:11:12.5", "Books", 10.0, "u1", 1), ("2026-04-03 10:11:12.5", "Books", 10.0, "u1", 1),
        ("2026-04-03 10:11:13", None, 2.5, "", 2), ("2026-04-03 09:00:00", "", float("nan"), "u2", 2),
        (None, "Books ", 1.0, None, 3)]


def test_live_figures(spark):
    kpi = live.live_kpis(feed(spark, FEED)).collect()[0]
    assert (kpi.total_revenue, kpi.transactions, kpi.active_users) == (23.5, 5, 2)
    cats = {r.category: r.total_revenue for r in live.live_category_revenue(feed(spark, FEED)).collect()}
    assert cats == {"Books": 20.0, "Books ": 1.0}
    latest = live.latest_purchases(feed(spark, FEED), k=10).collect()
    assert [r.event_timestamp for r in latest][:2] == ["2026-04-03 10:11:13", "2026-04-03 10:11:12.5"]
    assert latest[-1].event_timestamp is None
    empty = live.live_kpis(feed(spark, [])).collect()[0]
    assert (empty.total_revenue, empty.transactions, empty.active_users) == (0.0, 0, 0)


def test_replayed_batches(spark):
    counts = {r.batch_id: (r.row_count, r.distinct_rows) for r in live.feed_batch_counts(feed(spark, FEED)).collect()}
    assert counts == {1: (2, 1), 2: (2, 2), 3: (1, 1)}
    assert live.feed_replay_dedup(feed(spark, FEED)).count() == 4


def test_approx_buyers_within_bound(spark, sf01):
    from cartwheel.plans import lake
    rows = lake.approx_buyers(spark, sf01).collect()
    assert rows and all(r.within_bound for r in rows)


def test_category_funnel(spark):
    rows = [("1", at(1), "u1", "s1", "view_item", "P1", "Books", 0.0),
            ("2", at(2), "u1", "s1", "add_to_cart", "P1", "Books", 5.0),
            ("3", at(3), "u1", "s1", "purchase", "P1", "Books", 5.0),
            ("4", at(4), "u2", "s2", "view_item", "P1", "Books", 0.0),
            ("5", at(5), "u2", None, "view_item", "P1", "Books", 0.0),
            ("6", at(6), "u3", "s3", "refund", "P1", "Books", -5.0),
            ("7", None, "u3", "s3", "view_item", "P1", "Books", 0.0)]
    out = {(r.event_date, r.category): r for r in sales.category_funnel(silver(spark, rows)).collect()}
    books = out[(T0.date(), "Books")]
    assert (books.views, books.carts, books.purchases) == (3, 1, 1)
    assert (books.viewing_sessions, books.carting_sessions, books.buying_sessions) == (2, 1, 1)
    assert books.view_to_cart == 1 / 3 and books.cart_to_purchase == 1.0
    no_day = out[(None, "Books")]
    assert (no_day.views, no_day.carts, no_day.view_to_cart, no_day.cart_to_purchase) == (1, 0, 0.0, None)
