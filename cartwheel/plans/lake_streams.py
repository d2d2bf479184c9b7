"""Streaming jobs over a lake folder, each taking ``(spark, lake_dir)``.

Each runs its stream over the lake table as a bounded ``availableNow`` run
(the same query a deployment runs with a processing-time trigger), writing
sinks and checkpoints into a fresh run folder under the session's shared
folder, and returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import sales
from cartwheel.sources.csv_io import read_feed
from cartwheel.sources.lake import read_table, table_path
from cartwheel.sources.schemas import BRONZE_SCHEMA, FEED_SCHEMA, FEED_WITH_BATCH_SCHEMA, SILVER_SCHEMA
from cartwheel.session import configure, new_run_dir
from cartwheel.streaming import jobs
from cartwheel.streaming.sources import broker_stream, run_to_end, table_stream

FEED_TABLE_SCHEMA = FEED_WITH_BATCH_SCHEMA


def _bronze_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    return table_stream(spark, table_path(lake_dir, "bronze_events", spark), BRONZE_SCHEMA)


def _silver_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    return table_stream(spark, table_path(lake_dir, "silver_events", spark), SILVER_SCHEMA)


def bronze_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream the recorded broker topic into a Bronze table; return the table."""
    out = new_run_dir(spark, "bronze-ingest")
    messages = broker_stream(spark, recorded_path=table_path(lake_dir, "event_messages", spark))
    run_to_end(jobs.bronze_ingest(spark, messages, f"{out}/bronze_events", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/bronze_events")


def _run_silver(spark: SparkSession, lake_dir: str) -> str:
    out = new_run_dir(spark, "silver-stream")
    run_to_end(jobs.silver_stream(spark, _bronze_stream(spark, lake_dir), f"{out}/silver_events",
                                  f"{out}/_checkpoint", feed_path=f"{out}/purchase_feed",
                                  counts_path=f"{out}/batch_counts"))
    return out


def silver_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the Silver stream over Bronze; return the Silver table."""
    return jobs.read_silver(spark, f"{_run_silver(spark, lake_dir)}/silver_events")


def stream_purchase_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the Silver stream over Bronze; return its purchase feed read back."""
    out = _run_silver(spark, lake_dir)
    return read_feed(spark, f"{out}/purchase_feed").select(*FEED_SCHEMA.fieldNames())


def gold_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the Gold window stream over Silver; return the closed windows."""
    out = new_run_dir(spark, "gold-stream")
    run_to_end(jobs.gold_stream(spark, _silver_stream(spark, lake_dir), f"{out}/gold_windows",
                                f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/gold_windows")


def gold_stream_exact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The Gold window stream with exact distinct buyers."""
    out = new_run_dir(spark, "gold-stream-exact")
    run_to_end(jobs.gold_stream(spark, _silver_stream(spark, lake_dir), f"{out}/gold_windows",
                                f"{out}/_checkpoint", exact=True))
    return spark.read.parquet(f"{out}/gold_windows")


def stream_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream-deduplicate Bronze by event id; return the output."""
    out = new_run_dir(spark, "stream-dedup")
    run_to_end(jobs.dedup_stream(spark, _bronze_stream(spark, lake_dir), f"{out}/events",
                                 f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/events")


def stream_dedup_within_watermark(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Watermark-bounded stream dedup of Bronze; return the output."""
    out = new_run_dir(spark, "stream-dedup-watermark")
    run_to_end(jobs.dedup_within_watermark_stream(spark, _bronze_stream(spark, lake_dir),
                                                  f"{out}/events", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/events")


def live_kpis_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Running dashboard totals over the feed as a stream; return the last totals."""
    out = new_run_dir(spark, "live-kpis")
    path = table_path(lake_dir, "purchase_feed", spark)
    queries = jobs.live_kpis_stream(spark, table_stream(spark, path, FEED_TABLE_SCHEMA),
                                    table_stream(spark, path, FEED_TABLE_SCHEMA),
                                    f"{out}/live_kpis", f"{out}/_checkpoint")
    for query in queries:
        run_to_end(query)
    return jobs.read_live_kpis(spark, f"{out}/live_kpis")


def lake_streams(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run all three streams over tables of a new catalog namespace; return the Gold windows.

    The recorded topic goes into ``bronze_events``, that into ``silver_events``, and its purchases into
    ``gold_windows``, each read and written by its catalog name. The purchase feed and the checkpoints
    are folders of the run.
    """
    configure(spark)
    out = new_run_dir(spark, "lake-streams")
    namespace = out.rsplit("/", 1)[1].replace("-", "_")
    bronze, silver, gold = (f"{namespace}.{table}" for table in ("bronze_events", "silver_events", "gold_windows"))
    messages = broker_stream(spark, recorded_path=table_path(lake_dir, "event_messages", spark))
    run_to_end(jobs.bronze_ingest(spark, messages, None, f"{out}/_checkpoints/bronze", table_name=bronze))
    run_to_end(jobs.silver_stream(spark, table_stream(spark, bronze, BRONZE_SCHEMA), silver, f"{out}/_checkpoints/silver", feed_path=f"{out}/purchase_feed"))
    run_to_end(jobs.gold_stream(spark, table_stream(spark, silver, SILVER_SCHEMA), gold, f"{out}/_checkpoints/gold"))
    return spark.table(gold)


def late_purchase_drop(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Purchases the Gold stream's watermark drops, from Silver's batch times."""
    return sales.late_purchases(read_table(spark, lake_dir, "silver_events"))
