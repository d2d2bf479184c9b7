"""Queries over a lake folder, each taking ``(spark, lake_dir)``.

A lake folder holds one Parquet dataset per table (see
:mod:`cartwheel.sources.lake`). These functions read the tables a query
needs and apply the operators; they return lazy DataFrames and write nothing.
Parameters other than the folder keep the jobs' defaults and can be passed by
keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import live, maintenance, profile, quality, refine, sales
from cartwheel.sources.lake import read_table

# Defaults of the maintenance audits: the time the lake's inventories were
# taken (audits are computed as of that time; pass ``now=`` for inventories
# taken at another time, as the command-line job does with the current time),
# 24 hours of snapshot retention, and 72 hours before a stray file counts as
# an orphan.
INVENTORY_TIME = dt.datetime(2026, 4, 29, tzinfo=dt.timezone.utc)
RETENTION = dt.timedelta(hours=24)
ORPHAN_GRACE = dt.timedelta(hours=72)
# Storage folder of the tables: files of table ``ns.t`` lie under ``<root>/ns/t/``.
WAREHOUSE_ROOT = "s3a://shoplake/warehouse"
# Default day for the one-day profiles (pass ``day=`` for another).
PROFILE_DAY = "2026-04-15"


def _silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "silver_events")


def _bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "bronze_events")


def _purchases(spark: SparkSession, lake_dir: str) -> DataFrame:
    return sales.purchases_only(_silver(spark, lake_dir))


def _feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "purchase_feed")


# --- Gold sales -------------------------------------------------------------

def hourly_category_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly sales per category with estimated distinct buyers."""
    return sales.hourly_category_sales(_purchases(spark, lake_dir))


def hourly_category_sales_exact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly sales per category with exact distinct buyers."""
    return sales.hourly_category_sales(_purchases(spark, lake_dir), exact=True)


def product_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue and units per product and category."""
    return sales.product_sales(_purchases(spark, lake_dir))


def user_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Spend, purchases and estimated sessions with a purchase, per user."""
    return sales.user_stats(_purchases(spark, lake_dir))


def user_stats_exact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Spend, purchases and exact sessions with a purchase, per user."""
    return sales.user_stats(_purchases(spark, lake_dir), exact=True)


def window_sales_preview(spark: SparkSession, lake_dir: str) -> DataFrame:
    """10-minute category sales over all purchases, open windows included."""
    return sales.window_sales(_purchases(spark, lake_dir))


def approx_buyers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated against exact distinct buyers per category."""
    return sales.approx_buyers(_purchases(spark, lake_dir))


def purchases_only(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver rows that are purchases."""
    return _purchases(spark, lake_dir)


def purchase_feed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver purchases as dashboard feed rows."""
    return sales.purchase_feed_rows(_purchases(spark, lake_dir))


def top_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 products with the highest revenue."""
    return sales.top_products(_purchases(spark, lake_dir))


def top_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 users with the highest spend."""
    return sales.top_users(_purchases(spark, lake_dir))


def latest_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 newest 10-minute category windows."""
    return sales.latest_windows(_purchases(spark, lake_dir))


def session_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-session activity from Silver."""
    return sales.session_summary(_silver(spark, lake_dir))


def gold_revenue_reconcile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly, product and user Gold revenue against all purchases."""
    return sales.revenue_reconcile(_purchases(spark, lake_dir))


def valid_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver rows with a non-negative price."""
    return refine.valid_prices(_silver(spark, lake_dir))


# --- Bronze refinement ------------------------------------------------------

def decode_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Broker messages decoded into the nine Bronze fields."""
    messages = read_table(spark, lake_dir, "event_messages")
    return refine.decode_events(messages, keep=["topic_partition", "msg_offset"])


def drop_null_event_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze rows that carry an event id."""
    return refine.drop_null_event_ids(_bronze(spark, lake_dir))


def parse_event_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze with event times parsed to UTC timestamps."""
    return refine.parse_event_times(_bronze(spark, lake_dir))


def default_missing_prices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze with missing prices set to 0.0."""
    return refine.default_missing_prices(_bronze(spark, lake_dir))


def stamp_processed_at(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze with the run's processing time added."""
    return refine.stamp_processed_at(_bronze(spark, lake_dir))


def dedup_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One Bronze row per event id."""
    return refine.dedup_events(_bronze(spark, lake_dir))


def events_on_day(spark: SparkSession, lake_dir: str, day: str = PROFILE_DAY) -> DataFrame:
    """Bronze rows of one calendar day."""
    return refine.events_on_day(_bronze(spark, lake_dir), day)


# --- Bronze profiling -------------------------------------------------------

def bronze_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Number of Bronze rows."""
    return profile.bronze_row_count(_bronze(spark, lake_dir))


def bronze_freshness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest parseable Bronze event time."""
    return profile.bronze_freshness(_bronze(spark, lake_dir))


def daily_volume(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze rows per calendar day."""
    return profile.daily_volume(_bronze(spark, lake_dir))


def day_type_mix(spark: SparkSession, lake_dir: str, day: str = PROFILE_DAY) -> DataFrame:
    """Event-type counts for one calendar day."""
    return profile.day_type_mix(_bronze(spark, lake_dir), day)


def latest_bronze_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five latest Bronze events."""
    return profile.latest_bronze_events(_bronze(spark, lake_dir))


def bronze_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-day volume with the latest event time."""
    return profile.bronze_profile(_bronze(spark, lake_dir))


# --- Live dashboard figures -------------------------------------------------

def live_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue, transactions and distinct buyers of the whole feed."""
    return live.live_kpis(_feed(spark, lake_dir))


def live_category_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Feed revenue per category."""
    return live.live_category_revenue(_feed(spark, lake_dir))


def latest_purchases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten newest feed rows."""
    return live.latest_purchases(_feed(spark, lake_dir))


def feed_replay_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The feed with replayed batches counted once."""
    return live.feed_replay_dedup(_feed(spark, lake_dir))


def feed_batch_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and distinct rows per feed micro-batch."""
    return live.feed_batch_counts(_feed(spark, lake_dir))


# --- Quality ----------------------------------------------------------------

def quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The Silver suite's per-rule report."""
    return quality.quality_report(_silver(spark, lake_dir))


def quality_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver rows breaking a rule, once per rule broken."""
    return quality.quality_violations(_silver(spark, lake_dir))


# --- Maintenance audits -----------------------------------------------------

def _inventories(spark: SparkSession, lake_dir: str):
    return (read_table(spark, lake_dir, "table_snapshots"),
            read_table(spark, lake_dir, "snapshot_files"),
            read_table(spark, lake_dir, "file_listing"))


def expired_snapshots(spark: SparkSession, lake_dir: str,
                      now: dt.datetime = INVENTORY_TIME) -> DataFrame:
    """Snapshots that expiry would remove."""
    snapshots, _, _ = _inventories(spark, lake_dir)
    return maintenance.expired_snapshots(snapshots, now - RETENTION)


def expired_files(spark: SparkSession, lake_dir: str,
                  now: dt.datetime = INVENTORY_TIME) -> DataFrame:
    """Files only expiring snapshots reference."""
    snapshots, files, _ = _inventories(spark, lake_dir)
    return maintenance.expired_files(snapshots, files, now - RETENTION)


def orphan_files(spark: SparkSession, lake_dir: str,
                 now: dt.datetime = INVENTORY_TIME, root: str = WAREHOUSE_ROOT) -> DataFrame:
    """Stored files no snapshot references, past the grace period."""
    _, files, listing = _inventories(spark, lake_dir)
    return maintenance.orphan_files(listing, files, now - ORPHAN_GRACE, root)


def compaction_plan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current-snapshot file counts before and after compaction."""
    snapshots, files, _ = _inventories(spark, lake_dir)
    return maintenance.compaction_plan(snapshots, files)


def table_maintenance(spark: SparkSession, lake_dir: str,
                      now: dt.datetime = INVENTORY_TIME, root: str = WAREHOUSE_ROOT) -> DataFrame:
    """All maintenance audits, one row per table."""
    snapshots, files, listing = _inventories(spark, lake_dir)
    return maintenance.table_maintenance(snapshots, files, listing,
                                         now - RETENTION, now - ORPHAN_GRACE, root)


def customer_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weekly buyer cohorts with their later purchases."""
    return sales.customer_retention(_silver(spark, lake_dir))


def category_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """View, cart and purchase funnel per event day and category."""
    return sales.category_funnel(_silver(spark, lake_dir))


def snapshot_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Files and rows that each commit added and removed."""
    snapshots, files, _ = _inventories(spark, lake_dir)
    return maintenance.snapshot_changes(snapshots, files)


def missing_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Files that snapshots reference but storage no longer holds."""
    return maintenance.missing_files(*_inventories(spark, lake_dir))


def abandoned_carts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Products put in the cart but not bought in the same session."""
    return sales.abandoned_carts(_silver(spark, lake_dir))
