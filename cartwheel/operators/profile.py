"""Bronze profiling: volume, freshness, per-day counts and latest events.

Bronze keeps the event time as client text, so profiling reads it with the
shared parsing rules: freshness and "latest" use the parsed UTC time, while
per-day counts use the date written at the start of the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.ranking import rank_top
from cartwheel.functions.times import event_date_from_text, parse_event_time
from cartwheel.operators.refine import events_on_day
from cartwheel.sources.schemas import EVENT_FIELDS


def bronze_row_count(bronze: DataFrame) -> DataFrame:
    """One row: every Bronze row counted, copies and all-null rows included."""
    return bronze.agg(F.count(F.lit(1)).alias("row_count"))


def bronze_freshness(bronze: DataFrame) -> DataFrame:
    """One row: the latest parseable event time; unparseable text is ignored."""
    return bronze.agg(F.max(parse_event_time("event_timestamp")).alias("latest_event"))


def daily_volume(bronze: DataFrame) -> DataFrame:
    """Rows per calendar day of the event-time text, null date first."""
    return bronze.groupBy(event_date_from_text("event_timestamp").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("event_count")) \
        .orderBy(F.col("event_date").asc_nulls_first())


def day_type_mix(bronze: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows per exact event-type value on one calendar day."""
    return events_on_day(bronze, day).groupBy("event_type") \
        .agg(F.count(F.lit(1)).alias("event_count"))


def latest_bronze_events(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the latest parsed event time.

    Rows without a parseable time come last; ties go to event id and then the
    other columns' text, nulls first.
    """
    keyed = bronze.select(*EVENT_FIELDS, parse_event_time("event_timestamp").alias("_time"))
    order = [F.col("_time").desc_nulls_last(), F.col("event_id").asc_nulls_first()]
    order += [F.col(c).cast("string").asc_nulls_first() for c in EVENT_FIELDS if c != "event_id"]
    return rank_top(keyed, order, k).drop("_time")


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Per-day volume, each row also carrying the table's latest event time.

    One scan: each day's row also keeps its latest parsed time, and the
    table's latest is the maximum over the day rows -- one row per calendar
    day, so that last step is small however large Bronze is.
    """
    per_day = bronze.groupBy(event_date_from_text("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max(parse_event_time("event_timestamp")).alias("day_latest"))
    return per_day.select(
        "event_date", "event_count",
        F.max("day_latest").over(Window.partitionBy()).alias("latest_event"),
    ).orderBy(F.col("event_date").asc_nulls_first())


def bronze_verify(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The latest ``k`` events, each carrying the table's total row count."""
    total = bronze_row_count(bronze).scalar()
    return latest_bronze_events(bronze, k).withColumn("bronze_rows", total)
