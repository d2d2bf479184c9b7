"""Jobs over a lake folder that write, each taking ``(spark, lake_dir)``.

They read the lake's input tables, write their outputs into a fresh run
folder under the session's shared folder (``spark.checkpoint.dir``), and
return what they wrote, read back. The input folder is never written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.quality import QualityGateError
from cartwheel.plans import batch, extracts, incremental
from cartwheel.sources.lake import read_table, table_path
from cartwheel.session import new_run_dir

# Catalog name tried first when looking for Bronze; the lake folder's table
# is the fallback.
BRONZE_TABLE_NAME = "lake.bronze_events"

log = logging.getLogger(__name__)


def silver_rebuild(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild Silver from the lake's Bronze into a new table; return it."""
    out = new_run_dir(spark, "silver-rebuild")
    return batch.silver_rebuild(spark, read_table(spark, lake_dir, "bronze_events"), f"{out}/silver_events")


def silver_catch_up(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bring a copy of the lake's Silver, laid out by processing day, up to date from Bronze; return it."""
    silver = f"{new_run_dir(spark, 'silver-catch-up')}/silver_events"
    incremental.lay_out_by_processed_day(read_table(spark, lake_dir, "silver_events"), silver)
    return incremental.catch_up_silver(spark, read_table(spark, lake_dir, "bronze_events"), silver)


def gold_rebuild(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild the Gold tables and extracts from the lake's Silver; return hourly."""
    gold = batch.GoldPaths(new_run_dir(spark, "gold-rebuild"))
    return batch.gold_rebuild(spark, read_table(spark, lake_dir, "silver_events"), gold)


def gold_csv_export(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the Gold CSV extracts; return the product extract read back."""
    out = new_run_dir(spark, "gold-export")
    return batch.gold_csv_export(spark, read_table(spark, lake_dir, "silver_events"), out)


def gated_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver rebuild, quality gate, Gold rebuild; return the recorded report.

    When a rule fails Gold is not rebuilt and the report is returned; the
    command-line job turns that into a failed exit status.
    """
    out = new_run_dir(spark, "gated-refresh")
    try:
        return batch.gated_refresh(spark, read_table(spark, lake_dir, "bronze_events"),
                                   f"{out}/silver_events", batch.GoldPaths(f"{out}/gold"),
                                   f"{out}/quality_report")
    except QualityGateError as failed:
        return failed.report


def quality_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Evaluate the suite on the lake's Silver; return the recorded report."""
    out = new_run_dir(spark, "quality-check")
    try:
        return batch.check_quality(spark, read_table(spark, lake_dir, "silver_events"),
                                   f"{out}/quality_report")
    except QualityGateError as failed:
        return failed.report


def gold_quality_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild Gold from the lake's Silver and evaluate its rules; return the recorded report."""
    out = new_run_dir(spark, "gold-quality")
    gold = batch.GoldPaths(f"{out}/gold")
    batch.gold_rebuild(spark, read_table(spark, lake_dir, "silver_events"), gold)
    try:
        return batch.check_gold_quality(spark, gold, f"{out}/report")
    except QualityGateError as failed:
        return failed.report


def quality_verdict(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Record the suite's verdict on the lake's Silver; return it, also when it is a fail."""
    out = new_run_dir(spark, "quality-verdict")
    try:
        return batch.enforce_verdict(spark, read_table(spark, lake_dir, "silver_events"), f"{out}/verdict")
    except QualityGateError as failed:
        return failed.report


def quality_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the quarantine table of rule-breaking Silver rows; return it."""
    out = new_run_dir(spark, "quarantine")
    return batch.quarantine_violations(spark, read_table(spark, lake_dir, "silver_events"),
                                       f"{out}/silver_quarantine")


def bronze_verify(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find Bronze (catalog name, else the lake folder), count it, show the latest five."""
    return batch.bronze_verify(spark, [BRONZE_TABLE_NAME, table_path(lake_dir, "bronze_events", spark)])


def undecodable_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the recorded messages without an event id to a quarantine table, with the reason; return it."""
    out = new_run_dir(spark, "quarantine")
    found = batch.quarantine_messages(spark, read_table(spark, lake_dir, "event_messages"), f"{out}/messages")
    return found.select("topic_partition", "msg_offset", "broker_time", "reason", "msg_value")


def ingest_lag(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest lag of the recorded messages per day and platform."""
    return batch.ingest_lag(spark, read_table(spark, lake_dir, "event_messages"), f"{new_run_dir(spark, 'ingest-lag')}/lags")


def compact_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compact the lake's Bronze into a new location; return the copy."""
    out = new_run_dir(spark, "compaction")
    result = batch.compact_table(spark, table_path(lake_dir, "bronze_events", spark),
                                 f"{out}/bronze_events")
    log.info("compacted %s files into %s", result.files_before, result.files_after)
    return result.table


def feed_csv_roundtrip(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the lake's purchase feed as per-batch CSV folders; read it back."""
    out = new_run_dir(spark, "feed")
    return batch.feed_csv_roundtrip(spark, read_table(spark, lake_dir, "purchase_feed"), f"{out}/feed")


def dashboard_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One dashboard refresh over the lake's feed and the Gold extracts of its Silver."""
    out = new_run_dir(spark, "dashboard")
    batch.gold_csv_export(spark, read_table(spark, lake_dir, "silver_events"), out)
    return batch.dashboard_refresh(read_table(spark, lake_dir, "purchase_feed"), *extracts.read_gold_extracts(spark, out))


def gold_dashboard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The dashboard's batch tab, from the Gold extracts of the lake's Silver."""
    out = new_run_dir(spark, "gold-dashboard")
    batch.gold_csv_export(spark, read_table(spark, lake_dir, "silver_events"), out)
    return extracts.batch_panels(*extracts.read_gold_extracts(spark, out))
