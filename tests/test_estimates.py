"""Estimated distinct counts stay within their bound of the exact counts."""

import pytest

from cartwheel.plans import lake, lake_streams


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 20 else 0.15 * exact)


def check(estimated, exact, keys, col):
    want = {tuple(r[k] for k in keys): r[col] for r in exact.collect()}
    got = {tuple(r[k] for k in keys): r[col] for r in estimated.collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if not within(got[k], want[k])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_estimates_within_bound(spark, folder, request):
    d = request.getfixturevalue(folder)
    check(lake.hourly_category_sales(spark, d), lake.hourly_category_sales_exact(spark, d),
          ["hour_start", "category"], "unique_buyers")
    check(lake.user_stats(spark, d), lake.user_stats_exact(spark, d), ["user_id"], "session_count")
    exact_users = lake.user_stats_exact(spark, d)
    top = lake.top_users(spark, d)
    sessions = {r.user_id: r.session_count for r in exact_users.collect()}
    assert all(within(r.session_count, sessions[r.user_id]) for r in top.collect())


def test_stream_estimates_within_bound(spark, sf01):
    check(lake_streams.gold_stream(spark, sf01), lake_streams.gold_stream_exact(spark, sf01),
          ["hour_start", "category"], "unique_buyers")


def test_tighter_error_is_passed_through(spark, sf01):
    from cartwheel.operators import sales
    from cartwheel.sources.lake import read_table
    purchases = sales.purchases_only(read_table(spark, sf01, "silver_events"))
    text = sales.user_stats(purchases, rsd=0.01)._jdf.queryExecution().optimizedPlan().toString()
    assert "0.01" in text
