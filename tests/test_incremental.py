"""Tables brought up to date from what changed. All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cartwheel.operators import refine, sales
from cartwheel.plans import batch, incremental, lake_jobs
from cartwheel.sources.lake import read_table
from cartwheel.sources.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

DAY = dt.datetime(2026, 4, 1, 9)


def stored_row(event_id, days, price=1.0, event_type="purchase"):
    at = DAY + dt.timedelta(days=days)
    return (event_id, at, "u", "s", event_type, "P", "C", price, "web", at)


def offered_row(event_id, price=None, text="2026-04-02T10:00:00Z"):
    return (event_id, text, "u", "s", "purchase", "P", "C", price, "web")


def data_files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_silver_catches_up_and_rewrites_only_days_with_copies(spark, tmp_path):
    path = str(tmp_path / "silver")
    stored = [stored_row("a", 0), stored_row("b", 0), stored_row("c", 1), stored_row("a", 2), stored_row("b", 3), stored_row("d", 3), stored_row("e", 4), stored_row("e", 4)]
    incremental.lay_out_by_processed_day(spark.createDataFrame(stored, SILVER_SCHEMA).coalesce(1), path)
    before = data_files(path)
    bronze = spark.createDataFrame([offered_row("a", 99.0), offered_row("f"), offered_row("f"), offered_row("g", 3.5, "not a time"), offered_row(None, 1.0), offered_row("g", 3.5, "not a time")], BRONZE_SCHEMA)
    found = {r["event_id"]: r for r in incremental.catch_up_silver(spark, bronze, path).collect()}
    expected = {row[0]: row for row in reversed(stored)}
    assert {i: tuple(found[i]) for i in "abcde"} == expected
    assert (found["f"]["price"], found["g"]["price"], found["g"]["event_timestamp"]) == (0.0, 3.5, None)
    assert found["f"]["processed_at"] == found["g"]["processed_at"] > DAY
    assert spark.read.parquet(path).count() == len(found) == 7
    after = data_files(path)
    kept = {p for p in before if "=2026-04-01" in p or "=2026-04-02" in p}
    assert len(kept) == 2 and all(after[p] == before[p] for p in kept)

    again = incremental.catch_up_silver(spark, bronze, path)
    assert {r["event_id"]: r for r in again.collect()} == found
    assert data_files(path) == after


def test_silver_catches_up_from_nothing(spark, tmp_path):
    path = str(tmp_path / "silver")
    incremental.lay_out_by_processed_day(spark.createDataFrame([stored_row("a", 0)], SILVER_SCHEMA), path)
    assert incremental.catch_up_silver(spark, spark.createDataFrame([], BRONZE_SCHEMA), path).count() == 1


def test_caught_up_silver_holds_each_event_of_both_tables_once(spark, odd):
    found = lake_jobs.silver_catch_up(spark, odd)
    silver, bronze = (read_table(spark, odd, f"{name}_events") for name in ("silver", "bronze"))
    ids = silver.select("event_id").union(bronze.where("event_id is not null").select("event_id")).distinct()
    assert found.count() == ids.count() == found.select("event_id").distinct().count()
    first = silver.groupBy("event_id").agg(F.min("processed_at").alias("processed_at"))
    assert found.join(first, ["event_id", "processed_at"]).count() == first.count()
    assert found.join(first, "event_id", "left_semi").exceptAll(silver).count() == 0
    cleaned = refine.parse_event_times(refine.default_missing_prices(bronze.where("event_id is not null")))
    assert found.join(first, "event_id", "left_anti").drop("processed_at").exceptAll(cleaned).count() == 0


def refreshed(spark, gold, rows, since_day, path):
    silver = spark.createDataFrame(rows, SILVER_SCHEMA).withColumn(batch.EVENT_DATE, F.to_date("event_timestamp"))
    silver.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(batch.EVENT_DATE).parquet(path)
    return incremental.refresh_changed_days(spark, spark.read.parquet(path), gold, DAY + dt.timedelta(days=since_day))


def test_gold_is_refreshed_from_changed_days_in_folders_and_in_a_catalog(spark, tmp_path):
    old = [stored_row("a", 0), stored_row("b", 1, 2.0), stored_row("c", 2, 4.0), (*stored_row("n", 0)[:1], None, *stored_row("n", 0, 7.0)[2:])]
    late = stored_row("d", 1, 8.0)[:-1] + (DAY + dt.timedelta(days=9),)
    view = stored_row("v", 2, 0.0, "view_item")[:-1] + (DAY + dt.timedelta(days=9),)
    for root in (str(tmp_path / "gold"), "gold_by_day"):
        gold = batch.GoldPaths(root, exports_dir=str(tmp_path / "exports"))
        silver = spark.createDataFrame(old, SILVER_SCHEMA).withColumn(batch.EVENT_DATE, F.to_date("event_timestamp"))
        batch.gold_rebuild_days(spark, silver, gold)
        for _ in range(2):
            # c was returned and is gone; its day has only a view left.
            rows = [old[0], old[1], old[3], late, view]
            found = refreshed(spark, gold, rows, 5, str(tmp_path / "silver"))
            assert sorted((r["total_revenue"], r["refreshed"]) for r in found.collect()) == [(1.0, False), (7.0, False), (10.0, True)]
            purchases = sales.purchases_only(spark.createDataFrame(rows, SILVER_SCHEMA))
            assert batch.read_any(spark, gold.products).collect() == sales.product_sales(purchases).collect()
            assert batch.read_any(spark, gold.users).collect() == sales.user_stats(purchases).collect()
        # The day without an event time changes, too, and loses its rows.
        timeless = (*view[:1], None, *view[2:])
        found = refreshed(spark, gold, [old[0], late, timeless], 5, str(tmp_path / "silver"))
        assert sorted((r["total_revenue"], r["refreshed"]) for r in found.collect()) == [(1.0, False), (8.0, True)]


def test_late_purchases_return_to_their_windows(spark, tmp_path):
    def bought(event_id, minute, batch, price, category="C"):
        return (event_id, DAY + dt.timedelta(minutes=minute), "u" + event_id, "s", "purchase", "P", category, price, "web", DAY + dt.timedelta(days=batch))

    rows = [bought("a", 1, 0, 1.0), bought("b", 50, 0, 2.0), bought("c", 2, 1, 4.0), bought("d", 15, 1, 8.0, None), bought("e", 80, 1, 16.0)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    on_time = sales.window_sales(spark.createDataFrame([rows[0], rows[1]], SILVER_SCHEMA), with_buyers=True)
    on_time.write.parquet(f"{tmp_path}/windows")
    for _ in range(2):
        found = incremental.repair_gold_windows(spark, silver, spark.read.parquet(f"{tmp_path}/windows"), f"{tmp_path}/repairs")
        assert sorted((r["hour_start"].minute, r["category"] or "-", r["total_revenue"], r["unique_buyers"], r["late_purchases"]) for r in found.collect()) == \
            [(0, "C", 5.0, 2, 1), (10, "-", 8.0, 1, 1), (50, "C", 2.0, 1, 0)]


def test_bronze_recovers_what_the_broker_still_offers(spark, tmp_path):
    def sent(*offsets):
        rows = [(o % 2, o // 2, DAY, f'{{"event_id":"e{o}"}}'.encode() if o % 5 else None) for o in offsets]
        return spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time timestamp, msg_value binary")

    path = str(tmp_path / "bronze")
    refine.decode_events(sent(*range(10)), keep=["topic_partition", "msg_offset", "broker_time"]).write.parquet(path)
    found = incremental.recover_bronze(spark, sent(*range(6, 10), *range(14, 20)), path)
    assert sorted(2 * r["msg_offset"] + r["topic_partition"] for r in found.where("recovered").collect()) == list(range(14, 20))
    assert found.where("not recovered").count() == 10
    stored = spark.read.parquet(path)
    assert stored.count() == 16 and sorted(r["lost"] for r in incremental.lost_messages(stored).collect()) == [2, 2]
    assert incremental.next_offsets(stored, "shop") == '{"shop": {"0": 10, "1": 10}}'
    again = incremental.recover_bronze(spark, sent(*range(14, 20)), path)
    assert again.where("recovered").count() == 0 and again.count() == 16
