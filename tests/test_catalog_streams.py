"""The three streams over catalog tables. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

MESSAGES = "topic_partition int, msg_offset long, topic string, msg_key binary, msg_value binary, broker_time timestamp, timestamp_type int"


def forget_last_commit(checkpoint):
    """As when a run dies after its output is written and before it is committed."""
    commits = checkpoint / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_whole_chain_equals_batch_figures(spark, sf001):
    from cartwheel.operators import refine, sales
    from cartwheel.plans import lake_streams
    from cartwheel.sources.lake import read_table

    found = lake_streams.lake_streams(spark, sf001).drop("unique_buyers")
    silver = refine.clean_events(refine.decode_events(read_table(spark, sf001, "event_messages")))
    purchases = sales.purchases_only(silver)
    last = purchases.agg(F.max("event_timestamp")).first()[0]
    windows = sales.window_sales(purchases, with_buyers=True).drop("unique_buyers")
    expected = windows.where(F.col("hour_end") <= F.lit(last) - F.expr("INTERVAL 10 MINUTES"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() > 50
