"""Jobs that bring stored tables up to date and rewrite only what changed.

Silver is laid out by day: for :func:`catch_up_silver` by the day
of processing, so that new rows meet no old folder, and for
:func:`refresh_changed_days` by the day of the event, by which Gold is kept.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import refine, sales
from cartwheel.plans.batch import EVENT_DATE, GoldPaths, gold_rebuild_days, replace_days
from cartwheel.session import new_run_dir
from cartwheel.sources.lake import read_any, replace_table
from cartwheel.sources.schemas import SILVER_SCHEMA

PROCESSED_DATE = "processed_date"


def lay_out_by_processed_day(silver: DataFrame, path: str) -> None:
    """Write Silver with one folder per UTC day of ``processed_at``."""
    replace_table(silver.withColumn(PROCESSED_DATE, F.to_date("processed_at")), path, [PROCESSED_DATE])


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catch_up_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Add the events that the stored Silver lacks and remove copies that a replay stored.

    For the time after an outage or a lost checkpoint: no stored event changes
    or is lost, and a run that finds nothing to do writes nothing. ``silver_path``
    is a folder as :func:`lay_out_by_processed_day` writes it.

    * Missing events are found by id alone, so only ids are shuffled; the whole
      Bronze rows of the missing ones are then cleaned as in a rebuild and
      appended under the day of this run.
    * Of an event stored more than once the row with the earliest
      ``processed_at`` stays. Only the days that hold a later copy are rewritten.

    Returns the table after the run.
    """
    _remove_later_copies(_stored(spark, silver_path), silver_path)
    offered = refine.drop_null_event_ids(bronze).select("event_id").distinct()
    missing = _written(offered.join(_stored(spark, silver_path), "event_id", "left_anti"), "missing-events")
    if not missing.isEmpty():
        added = refine.clean_events(bronze.join(missing, "event_id", "left_semi"))
        added.withColumn(PROCESSED_DATE, F.to_date("processed_at")).write.mode("append").partitionBy(PROCESSED_DATE).parquet(silver_path)
    return _stored(spark, silver_path).drop(PROCESSED_DATE)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField(PROCESSED_DATE, T.DateType())])
    return spark.read.schema(schema).parquet(path)  # lists the files that are there now


def _remove_later_copies(stored: DataFrame, path: str) -> None:
    # Both levels combine in each task first, so an event with very many copies is a few rows here.
    by_day = stored.groupBy("event_id", PROCESSED_DATE).agg(F.min("processed_at").alias("first_of_day"), F.count(F.lit(1)).alias("copies"))
    repeated = _written(by_day.groupBy("event_id").agg(F.min("first_of_day").alias("first"), F.sum("copies").alias("copies"))
                        .where("copies > 1").select("event_id", "first"), "repeated-events")
    if repeated.isEmpty():
        return
    changed = by_day.join(repeated, "event_id").where("copies > 1 or first_of_day > first").select(PROCESSED_DATE).distinct()
    days = [r[0] for r in changed.collect()]
    marked = stored.where(F.col(PROCESSED_DATE).isin(days)).join(repeated, "event_id", "left")
    single = marked.where("first is null").unionByName(marked.where("processed_at = first").dropDuplicates(["event_id"]))
    kept = _written(single.select(stored.columns), "kept-events")
    filled = {r[0] for r in kept.select(PROCESSED_DATE).distinct().collect()}
    replace_days(kept, path, [str(day) for day in days if day not in filled], PROCESSED_DATE)


def changed_days(silver: DataFrame, since: dt.datetime) -> list[str | None]:
    """Event days with a row processed at or after ``since``; None stands for rows without an event time."""
    recent = silver.where(F.col("processed_at") >= F.lit(since))
    return [r[0] for r in recent.select(F.col(EVENT_DATE).cast("string")).distinct().collect()]


def refresh_changed_days(spark: SparkSession, silver: DataFrame, gold: GoldPaths, since: dt.datetime) -> DataFrame:
    """Refresh Gold from the event days that have changed since the last refresh, at ``since``.

    ``silver`` is laid out by event day and ``gold`` was made by
    :func:`~cartwheel.plans.batch.gold_rebuild_days`. Returns the whole hourly
    table; ``refreshed`` tells which of its rows belong to changed days.
    """
    days = changed_days(silver, since)
    hourly = gold_rebuild_days(spark, silver, gold, days)
    changed = F.coalesce(F.col(EVENT_DATE).cast("string"), F.lit("")).isin([day or "" for day in days])
    return hourly.withColumn("refreshed", changed).drop(EVENT_DATE)


def repair_gold_windows(spark: SparkSession, silver: DataFrame, windows: DataFrame, repairs_path: str) -> DataFrame:
    """Put the purchases that came too late for the Gold stream back into its 10-minute windows.

    The stream's own table is a log to which only the stream appends, so windows with late purchases, summed up
    again from all of theirs, go into a table of repairs, which each run replaces.
    Returns the windows as corrected: the repaired ones, also those that the
    stream never wrote, with their number of ``late_purchases``, and all others as they were, with 0.
    """
    late = sales.late_purchases(silver).groupBy(F.col("window_start").alias("hour_start"), "category").agg(F.count(F.lit(1)).alias("late_purchases"))
    whole = sales.window_sales(sales.purchases_only(silver), with_buyers=True)
    same = (F.col("w.hour_start") == F.col("r.hour_start")) & F.col("w.category").eqNullSafe(F.col("r.category"))
    replace_table(whole.alias("w").join(late.alias("r"), same).select("w.*", "late_purchases"), repairs_path)
    repairs = read_any(spark, repairs_path)
    right = windows.alias("w").join(repairs.alias("r"), same, "left_anti").withColumn("late_purchases", F.lit(0).cast("bigint"))
    return right.unionByName(repairs)


MESSAGE_ID = ["topic_partition", "msg_offset"]


def recover_bronze(spark: SparkSession, messages: DataFrame, bronze_path: str) -> DataFrame:
    """Append the messages that a stored Bronze table lacks, after the ingest stream has lost its checkpoint.

    ``messages`` are those that the broker still offers; Bronze keeps the
    partition, offset and broker time of each of its rows, by which they are told apart.
    Only these ids are compared; stored rows stay as they are, and a second run appends nothing.

    Returns the whole table, in which ``recovered`` marks the rows of this run.
    :func:`next_offsets` then tells where a new stream goes on, and
    :func:`lost_messages` what neither side holds any more.
    """
    stored = read_any(spark, bronze_path)
    missing = messages.join(stored.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    added = _written(refine.decode_events(missing, keep=[*MESSAGE_ID, "broker_time"]), "recovered-messages")
    before = stored.withColumn("recovered", F.lit(False))  # the files that are there now
    if not added.isEmpty():
        added.write.mode("append").parquet(bronze_path)
    return before.unionByName(added.withColumn("recovered", F.lit(True)))


def next_offsets(bronze: DataFrame, topic: str) -> str:
    """The ``startingOffsets`` of a stream that goes on after the stored messages of each partition."""
    last = bronze.groupBy("topic_partition").agg(F.max("msg_offset").alias("last")).collect()
    return json.dumps({topic: {str(r["topic_partition"]): r["last"] + 1 for r in sorted(last)}})


def lost_messages(bronze: DataFrame) -> DataFrame:
    """Per partition, the number of messages missing between the first and the last that are stored."""
    span = F.max("msg_offset") - F.min("msg_offset") + 1
    return bronze.groupBy("topic_partition").agg((span - F.count(F.lit(1))).alias("lost"))
