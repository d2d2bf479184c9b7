"""Queries that keep any one copy of an id, checked by properties on odd rows."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import refine
from cartwheel.plans import lake_jobs, lake_streams
from cartwheel.sources.lake import read_table

CLEANED = {"silver_rebuild": lake_jobs.silver_rebuild, "silver_stream": lake_streams.silver_stream}


def cleaned_copies(bronze):
    """Every Bronze row with an id, cleaned but not deduplicated."""
    return refine.default_missing_prices(refine.parse_event_times(refine.drop_null_event_ids(bronze)))


@pytest.mark.parametrize("name", sorted(CLEANED))
def test_one_cleaned_copy_per_id(spark, odd, name):
    bronze = read_table(spark, odd, "bronze_events")
    out = CLEANED[name](spark, odd)
    ids = bronze.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    assert out.count() == ids.count() == out.select("event_id").distinct().count()
    assert out.drop("processed_at").exceptAll(cleaned_copies(bronze).distinct()).count() == 0
    assert out.select("processed_at").distinct().count() >= 1
    assert out.where(F.col("processed_at").isNull()).count() == 0


def test_stream_dedup_keeps_one_raw_copy_per_id(spark, odd):
    bronze = read_table(spark, odd, "bronze_events")
    out = lake_streams.stream_dedup(spark, odd)
    ids = bronze.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    assert out.count() == ids.count() == out.select("event_id").distinct().count()
    assert out.exceptAll(bronze.distinct()).count() == 0
