"""Live dashboard figures over the purchase feed.

The feed is appended to per micro-batch and read whole: live figures are
cumulative. Replayed batches stay in the raw figures (as the dashboard reads
them); :func:`feed_replay_dedup` and :func:`feed_batch_counts` expose and
repair the replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import as_takings, takings_parts
from cartwheel.functions.ranking import rank_top

FEED_COLUMNS = ["event_timestamp", "category", "price", "user_id"]


def _buyer(col: str = "user_id"):
    # A CSV feed reads empty text back as null, so empty ids are not buyers.
    return F.when(F.col(col) != F.lit(""), F.col(col))


def live_kpis(feed: DataFrame) -> DataFrame:
    """One row: revenue (NaN ignored, 0.0 if empty), rows, distinct buyers."""
    return feed.agg(
        as_takings(*takings_parts("price")).alias("total_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(_buyer()).alias("active_users"),
    )


def live_category_revenue(feed: DataFrame) -> DataFrame:
    """Revenue per exact category text; null or empty categories left out."""
    return feed.where(F.col("category").isNotNull() & (F.col("category") != F.lit(""))) \
        .groupBy("category") \
        .agg(as_takings(*takings_parts("price")).alias("total_revenue"))


def latest_purchases(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest feed rows by time text, null times last."""
    return rank_top(feed.select(*FEED_COLUMNS), [
        F.col("event_timestamp").desc_nulls_last(), F.col("user_id").asc_nulls_first(),
        F.col("category").asc_nulls_first(), F.col("price").asc_nulls_first()], k)


def feed_replay_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct feed row (all five columns, nulls equal)."""
    return feed.select(*FEED_COLUMNS, "batch_id").distinct()


def feed_batch_counts(feed: DataFrame) -> DataFrame:
    """Rows and distinct rows per micro-batch; more rows marks a replay.

    Counted in two aggregation levels (row, then batch), each with a partial
    aggregate before its shuffle, so a huge batch never gathers in one task
    as raw rows.
    """
    per_row = feed.groupBy(*FEED_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("batch_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
