"""Replays, new checkpoints and values that once broke jobs. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.money import exact_sum
from cartwheel.operators import maintenance, refine
from cartwheel.plans.batch import compact_table, feed_csv_roundtrip
from cartwheel.sources.files import write_note
from cartwheel.sources.schemas import BRONZE_SCHEMA, FEED_WITH_BATCH_SCHEMA
from cartwheel.streaming import jobs


def bronze(spark, path, ids, event_type="purchase"):
    rows = [(i, "2026-04-01T00:00:00Z", "u", "s", event_type, "p", "Home", 5.0, "web") for i in ids]
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def silver_ids(spark, path):
    return sorted(r["event_id"] for r in jobs.read_silver(spark, path).collect())


def test_a_half_written_batch_is_written_again(spark, tmp_path):
    silver, checkpoint = f"{tmp_path}/silver", f"{tmp_path}/checkpoint"
    write_note(spark, f"{checkpoint}/metadata", '{"id":"one"}')
    process = jobs.silver_batch_writer(silver, checkpoint, f"{tmp_path}/feed", None)
    bronze(spark, f"{tmp_path}/bronze", "abc")
    whole = refine.clean_events(spark.read.parquet(f"{tmp_path}/bronze"))
    # What a crash amid the write leaves: a folder with some rows and no note.
    whole.where("event_id = 'a'").withColumn(jobs.SILVER_BATCH_COL, F.lit(0)).write.partitionBy(jobs.SILVER_BATCH_COL).parquet(silver)
    process(whole, 0)
    process(whole, 0)
    assert silver_ids(spark, silver) == list("abc")


@pytest.mark.parametrize("payload", ['{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} junk }', "{'event_id':'a'}", '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"', "[]", "", '[{"event_id":"a"}]', None])
def test_what_is_not_one_object_decodes_to_nulls(spark, payload):
    row = refine.decode_events(spark.createDataFrame([(payload,)], "msg_value string")).collect()
    assert len(row) == 1 and set(row[0]) == {None}


def test_prices_decode_only_from_numbers_and_the_quoted_nan(spark):
    payloads = ['{"event_id":"a","price":NaN}', '{"event_id":"b","price":"NaN"}', ' {"event_id":"c","price":1.5} \n']
    found = {r["event_id"]: str(r["price"]) for r in refine.decode_events(spark.createDataFrame([(p,) for p in payloads], "msg_value string")).collect()}
    assert found["b"] == "nan" and found["c"] == "1.5" and found.get("a", "None") == "None"


def test_no_price_ends_a_revenue_job(spark):
    prices = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 1e18), ("b", 1.0), ("c", float("inf")), ("d", float("nan"))] + [("e", 9e12)] * 20_000, "k string, price double")
    found = {r["k"]: r["total"] for r in prices.groupBy("k").agg(exact_sum("price").alias("total")).collect()}
    assert found["a"] == 0.3 and found["b"] == 1e18 and found["c"] == float("inf") and found["d"] != found["d"] and found["e"] == pytest.approx(1.8e17)


def test_feed_keeps_carriage_returns(spark, tmp_path):
    rows = [("2026", text, 1.0, "u", 7) for text in ("a\rb", "c\r\nd", "e\nf", "", None)]
    feed = spark.createDataFrame(rows, FEED_WITH_BATCH_SCHEMA)
    found = feed_csv_roundtrip(spark, feed, f"{tmp_path}/feed")
    assert sorted(str(r["category"]) for r in found.collect()) == sorted(str(r[1]) for r in rows)


def test_many_batches_of_the_feed_start_no_process_each(spark, tmp_path):
    started = lambda: int(next(line for line in open("/proc/stat") if line.startswith("processes")).split()[1])
    feed = spark.range(3000).selectExpr("'2026' event_timestamp", "'Home' category", "1.0D price", "'u' user_id", "id batch_id")
    before = started()
    found = feed_csv_roundtrip(spark, feed, f"{tmp_path}/feed")
    assert started() - before < 3000
    assert found.select("batch_id").distinct().count() == found.count() == 3000
    assert len(list(tmp_path.glob("feed/batch_id=*/*.csv"))) == 3000


def test_compaction_splits_a_large_file(spark, tmp_path):
    spark.range(400_000).withColumn("x", F.rand(1)).coalesce(1).write.parquet(f"{tmp_path}/one")
    result = compact_table(spark, f"{tmp_path}/one", f"{tmp_path}/many", target_bytes=1 << 20)
    assert result.files_after >= 4 and result.table.count() == 400_000


def test_one_table_of_absurd_sizes_fails_alone(spark):
    snapshots = spark.sql("SELECT * FROM VALUES (1L, 'n.a', timestamp'2026-04-28'), (2L, 'n.b', timestamp'2026-04-28') t(snapshot_id, table_name, committed_at)")
    files = spark.createDataFrame([(1, "r/n/a/1", 2**62), (1, "r/n/a/2", 2**62), (2, "r/n/b/1", 5)], "snapshot_id long, file_path string, file_size_bytes long")
    listing = spark.createDataFrame([], "file_path string, file_size_bytes long, modified_at timestamp")
    report = maintenance.table_maintenance(snapshots, files, listing, "2026-04-28", "2026-04-26", "r")
    assert {r["table_name"]: (r["status"], r["files_before"]) for r in report.collect()} == {"n.a": ("failed", 2), "n.b": ("ok", 1)}
