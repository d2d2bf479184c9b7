"""Physical plans: pushdown, pruning, top-k, single scans, single parses."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cartwheel.plans import lake, lake_streams


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purchase_filter_and_columns_reach_the_scan(spark, sf01):
    text = plan(lake.product_sales(spark, sf01))
    assert "EqualTo(event_type,purchase)" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["category", "event_type", "price", "product_id"]


def test_aggregates_are_partial_before_the_shuffle(spark, sf01):
    text = plan(lake.user_stats_exact(spark, sf01))
    assert text.count("HashAggregate") >= 4 and "partial_count" in text


def test_top_k_does_not_sort_everything(spark, sf01):
    text = plan(lake.top_products(spark, sf01))
    assert "TakeOrderedAndProject" in text


def test_quality_report_scans_once(spark, sf01):
    text = plan(lake.quality_report(spark, sf01))
    assert text.count("FileScan parquet") == 1


def test_decode_parses_each_payload_once(spark, sf01):
    text = plan(lake.decode_events(spark, sf01))
    assert text.count("from_json(") == 1


def test_gold_stream_equals_preview_on_closed_windows(spark, sf01):
    streamed = lake_streams.gold_stream_exact(spark, sf01)
    preview = lake.window_sales_preview(spark, sf01)
    latest = spark.read.parquet(f"{sf01}/silver_events.parquet") \
        .where(F.col("event_type") == "purchase").agg(F.max("event_timestamp")).collect()[0][0]
    closed = preview.where(F.col("hour_start") + F.expr("INTERVAL 10 MINUTES")
                           <= F.lit(latest - dt.timedelta(minutes=10)))
    a = streamed.select("hour_start", "category", "total_revenue", "total_transactions")
    assert a.exceptAll(closed).count() == 0 and closed.exceptAll(a).count() == 0


def test_bronze_profile_scans_once(spark, sf01):
    assert plan(lake.bronze_profile(spark, sf01)).count("FileScan parquet") == 1


def test_funnel_counts_distinct_sessions_without_expanding_rows(spark, sf01):
    text = plan(lake.category_funnel(spark, sf01))
    assert "Expand" not in text and text.count("HashAggregate") >= 4


def test_session_summary_hash_aggregates_the_events(spark, sf01):
    text = plan(lake.session_summary(spark, sf01))
    # The scan feeds a hash aggregate; the sort-based step only sees one row
    # per session and user.
    below_scan = text.split("FileScan parquet")[0].rsplit("Exchange", 1)[-1]
    assert "HashAggregate" in below_scan and "SortAggregate" not in below_scan
