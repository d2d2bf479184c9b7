"""Maintenance audits, compaction, CSV round trips and the quality gate."""

import datetime as dt
import glob
import math
import os

from pyspark.sql import functions as F

from cartwheel.operators import maintenance
from cartwheel.plans import batch
from cartwheel.sources.lake import read_first_existing
from cartwheel.sources.schemas import BRONZE_SCHEMA

UTC_DAY = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

NOW = dt.datetime(2026, 4, 29)
ROOT = "s3a://lake/warehouse"


def hours_ago(h):
    return NOW - dt.timedelta(hours=h)


def inventories(spark):
    snapshots = spark.createDataFrame([
        (1, "ns.t", None, hours_ago(72), "append"),
        (2, "ns.t", 1, hours_ago(48), "append"),
        (3, "ns.t", 2, hours_ago(1), "overwrite"),
        (10, "ns.u", 9, hours_ago(90), "append"),
    ], "snapshot_id bigint, table_name string, parent_snapshot_id bigint, committed_at timestamp, operation string")
    def f(n):
        return f"{ROOT}/ns/t/data/{n}.parquet"
    files = spark.createDataFrame([
        (1, f("f1"), 100, 1), (2, f("f1"), 100, 1), (2, f("f2"), 200, 2), (3, f("f2"), 200, 2),
        (3, f("f3"), 300, 3), (10, f"{ROOT}/ns/u/data/g1.parquet", 10, 1), (99, f("ghost"), 5, 1),
    ], "snapshot_id bigint, file_path string, file_size_bytes bigint, record_count bigint")
    listing = spark.createDataFrame([
        (f("f1"), 100, hours_ago(96)), (f("f2"), 200, hours_ago(96)), (f("f3"), 300, hours_ago(96)),
        (f("f4"), 400, hours_ago(96)), (f("f5"), 500, hours_ago(1)),
        (f"{ROOT}/ns/t/data/_temporary/0/part-1.parquet", 7, hours_ago(96)),
        (f"{ROOT}/ns/t/.hidden.parquet", 7, hours_ago(96)),
        (f"{ROOT}/ns/u/data/g9.parquet", 0, hours_ago(100)),
    ], "file_path string, file_size_bytes bigint, modified_at timestamp")
    return snapshots, files, listing


def test_expiry_keeps_current_snapshot_and_frees_only_unshared_files(spark):
    snapshots, files, _ = inventories(spark)
    cutoff = NOW - dt.timedelta(hours=24)
    expired = sorted(r.snapshot_id for r in maintenance.expired_snapshots(snapshots, cutoff).collect())
    assert expired == [1, 2]
    freed = maintenance.expired_files(snapshots, files, cutoff).collect()
    assert [(r.file_path.rsplit("/", 1)[1], r.table_name, r.file_size_bytes) for r in freed] == \
        [("f1.parquet", "ns.t", 100)]


def test_orphans_skip_recent_referenced_and_hidden_files(spark):
    snapshots, files, listing = inventories(spark)
    orphans = maintenance.orphan_files(listing, files, NOW - dt.timedelta(hours=72), ROOT, with_table=True)
    got = sorted((r.file_path.rsplit("/", 1)[1], r.table_name) for r in orphans.collect())
    assert got == [("f4.parquet", "ns.t"), ("g9.parquet", "ns.u")]


def test_compaction_plan_and_table_report(spark):
    snapshots, files, listing = inventories(spark)
    plan = {r.table_name: r for r in maintenance.compaction_plan(snapshots, files, target_bytes=1000).collect()}
    t = plan["ns.t"]
    assert (t.current_snapshot_id, t.files_before, t.bytes_before, t.candidate_files, t.files_after) == (3, 2, 500, 2, 2)
    big = maintenance.compaction_plan(snapshots, files, target_bytes=100).collect()
    t = {r.table_name: r for r in big}["ns.t"]
    assert t.candidate_files == 2 and t.files_after == 5
    report = {r.table_name: r for r in maintenance.table_maintenance(
        snapshots, files, listing, NOW - dt.timedelta(hours=24), NOW - dt.timedelta(hours=72), ROOT,
        target_bytes=1000).collect()}
    assert (report["ns.t"].expired_snapshots, report["ns.t"].expired_files, report["ns.t"].orphan_files) == (2, 1, 1)
    assert (report["ns.u"].expired_snapshots, report["ns.u"].orphan_files, report["ns.u"].status) == (0, 1, "ok")


def test_compaction_rewrites_many_small_files_keeping_rows(spark, tmp_path, odd):
    source = str(tmp_path / "bronze")
    rows = spark.read.parquet(os.path.join(odd, "bronze_events.parquet"))
    rows.repartition(40).write.parquet(source)
    result = batch.compact_table(spark, source, str(tmp_path / "compacted"), target_bytes=64 * 1024 * 1024)
    assert result.files_before == 40 and result.files_after == 1
    assert result.table.exceptAll(rows).count() == 0 and rows.exceptAll(result.table).count() == 0
    assert len(glob.glob(source + "/*.parquet")) == 40


def test_gate_leaves_gold_alone_when_a_rule_fails(spark, tmp_path):
    good = [("e1", "2026-04-03T10:00:00Z", "u", "s", "purchase", "P", "C", 5.0, "web")]
    bad = good + [("e2", "junk", "u", "s", "refund", "P", "C", -1.0, "web")]
    gold = batch.GoldPaths(str(tmp_path / "gold"))
    report = batch.gated_refresh(spark, spark.createDataFrame(good, BRONZE_SCHEMA), str(tmp_path / "silver"),
                                 gold, str(tmp_path / "report"))
    assert all(r.success for r in report.collect())
    before = sorted(os.listdir(gold.hourly))
    try:
        batch.gated_refresh(spark, spark.createDataFrame(bad, BRONZE_SCHEMA), str(tmp_path / "silver"),
                            gold, str(tmp_path / "report"))
        raise AssertionError("the gate should fail")
    except batch.QualityGateError as failed:
        assert failed.failed == 3
        assert spark.read.parquet(str(tmp_path / "report")).where(~F.col("success")).count() == 3
    assert sorted(os.listdir(gold.hourly)) == before
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 2


def test_gold_rebuild_is_idempotent(spark, tmp_path, sf001):
    silver = spark.read.parquet(os.path.join(sf001, "silver_events.parquet"))
    gold = batch.GoldPaths(str(tmp_path / "gold"))
    first = sorted(batch.gold_rebuild(spark, silver, gold).collect(), key=str)
    second = sorted(batch.gold_rebuild(spark, silver, gold).collect(), key=str)
    assert first == second
    assert spark.read.csv(gold.exports + "/v1/gold_top_products", header=True).count() == 20


def test_jobs_write_catalog_tables(spark, tmp_path, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_events.parquet"))
    silver = batch.silver_rebuild(spark, bronze, "shoptest.silver_events")
    assert spark.catalog.tableExists("shoptest.silver_events")
    first = silver.count()
    silver = batch.silver_rebuild(spark, bronze, "shoptest.silver_events")
    assert silver.count() == first
    hourly = batch.gold_rebuild(spark, silver, batch.GoldPaths("shoptest", str(tmp_path / "exports")))
    assert hourly.count() == spark.table("shoptest.gold_category_sales").count() > 0
    found, df = read_first_existing(spark, ["shoptest.bronze_missing", "shoptest.silver_events"])
    assert found == "shoptest.silver_events" and df.count() == first


def test_silver_by_date_prunes_folders(spark, tmp_path, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_events.parquet"))
    path = str(tmp_path / "silver")
    silver = batch.silver_rebuild(spark, bronze, path, partition_by_date=True)
    plain = batch.silver_rebuild(spark, bronze, str(tmp_path / "plain"))
    assert silver.drop("event_date", "processed_at").exceptAll(plain.drop("processed_at")).count() == 0
    day = silver.where(F.col("event_date") == "2026-04-15")
    text = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert day.count() == plain.where(F.to_date("event_timestamp") == "2026-04-15").count()


def test_storage_listing_reads_sizes_not_contents(spark, tmp_path):
    from cartwheel.sources.lake import storage_listing
    for rel, size in [("ns/t/data/a.parquet", 10), ("ns/t/data/b.parquet", 0), ("ns/u/x.bin", 3),
                      ("ns/t/_temporary/0/c.parquet", 5)]:
        path = tmp_path / "lake" / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
    listing = storage_listing(spark, str(tmp_path / "lake"))
    got = sorted((r.file_path.rsplit("/lake/", 1)[1], r.file_size_bytes) for r in listing.collect())
    # Hidden folders and zero-byte files are not part of Spark's file scan.
    assert got == [("ns/t/data/a.parquet", 10), ("ns/u/x.bin", 3)]
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1][:80]


def test_refreshed_day_without_purchases_leaves_gold(spark, tmp_path):
    def bronze(*days):
        return spark.createDataFrame([(f"e{d}", f"2026-04-{d:02d}T10:00:00Z", "u", "s", "purchase", "P", "C", float(d), "web")
                                      for d in days], BRONZE_SCHEMA)
    silver, gold = str(tmp_path / "silver"), batch.GoldPaths(str(tmp_path / "gold"))

    def refresh(days, *kept):
        table = batch.silver_rebuild(spark, bronze(*kept), silver, partition_by_date=True)
        hourly = batch.gold_rebuild_days(spark, table, gold, days)
        return sorted(r.total_revenue for r in hourly.collect()), spark.read.parquet(gold.products).first().total_revenue
    assert refresh(None, 1, 2, 3) == ([1.0, 2.0, 3.0], 6.0)
    assert refresh(["2026-04-02"], 1, 3) == ([1.0, 3.0], 4.0)
    assert refresh(["2026-04-02"], 1, 2, 3) == ([1.0, 2.0, 3.0], 6.0)
    assert refresh(None, 3) == ([3.0], 3.0)


def test_gold_refresh_by_day_matches_a_full_rebuild(spark, tmp_path, sf01):
    from cartwheel.operators import sales
    bronze = spark.read.parquet(os.path.join(sf01, "bronze_events.parquet"))
    early = bronze.where(F.col("event_timestamp") < "2026-04-10")
    silver_path, gold = str(tmp_path / "silver"), batch.GoldPaths(str(tmp_path / "gold"))
    batch.gold_rebuild_days(spark, batch.silver_rebuild(spark, early, silver_path, partition_by_date=True), gold)
    silver = batch.silver_rebuild(spark, bronze, silver_path, partition_by_date=True)
    changed = [r.d for r in silver.select(F.col("event_date").cast("string").alias("d")).distinct().collect()
               if r.d is not None and r.d >= "2026-04-09"]
    hourly = batch.gold_rebuild_days(spark, silver, gold, changed + [None])
    full = sales.purchases_only(silver)

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    cols = ["hour_start", "category", "total_revenue", "total_transactions"]
    assert same(hourly.select(*cols), sales.hourly_category_sales(full).select(*cols))
    assert same(spark.read.parquet(gold.products), sales.product_sales(full))
    users = spark.read.parquet(gold.users)
    assert same(users.drop("session_count"), sales.user_stats(full).drop("session_count"))
    exact = {r.user_id: r.session_count for r in sales.user_stats(full, exact=True).collect()}
    assert all(abs(r.session_count - exact[r.user_id]) <= max(2, 0.15 * exact[r.user_id])
               for r in users.collect())


def test_gated_refresh_rerun_gives_the_same_report_and_gold(spark, tmp_path, sf001):
    bronze = spark.read.parquet(os.path.join(sf001, "bronze_events.parquet"))
    clean = bronze.where(F.col("event_type").isin("view_item", "add_to_cart", "purchase")
                         & (F.coalesce(F.col("price"), F.lit(0.0)) >= 0)
                         & F.col("event_timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$"))
    gold = batch.GoldPaths(str(tmp_path / "gold"))
    runs = []
    for _ in range(2):
        report = batch.gated_refresh(spark, clean, str(tmp_path / "silver"), gold, str(tmp_path / "report"))
        runs.append((sorted(map(tuple, report.collect())),
                     sorted(map(tuple, spark.read.parquet(gold.hourly).drop("unique_buyers").collect()))))
    assert runs[0] == runs[1] and all(r[-1] for r in runs[0][0])


def test_lake_folders_of_either_layout(spark, tmp_path, sf001):
    from cartwheel.plans import lake
    for name in ("bronze_events", "silver_events"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3) \
            .write.parquet(str(tmp_path / "lake" / name))
    folder_lake = str(tmp_path / "lake")
    assert lake.bronze_row_count(spark, folder_lake).collect() == lake.bronze_row_count(spark, sf001).collect()
    a = lake.product_sales(spark, folder_lake)
    b = lake.product_sales(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _inventories(spark):
    snapshots = spark.createDataFrame(
        [(1, "shop.events", None, UTC_DAY, "append"), (2, "shop.events", 1, UTC_DAY + dt.timedelta(hours=1), "replace")],
        "snapshot_id long, table_name string, parent_snapshot_id long, committed_at timestamp, operation string")
    files = spark.createDataFrame([(1, "s3a://lake/shop/events/a", 10, 5), (2, "s3a://lake/shop/events/b", 10, 5)],
                                  "snapshot_id long, file_path string, file_size_bytes long, record_count long")
    listing = spark.createDataFrame([("s3a://lake/shop/events/c", 10, UTC_DAY)], "file_path string, file_size_bytes long, modified_at timestamp")
    return snapshots, files, listing


def _broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_change_log_sends_no_inventory_through_the_driver(spark):
    snapshots, files, _ = _inventories(spark)
    changes = maintenance.snapshot_changes(snapshots, files)
    rows = {r["snapshot_id"]: r for r in changes.collect()}
    assert (rows[2]["added_files"], rows[2]["removed_files"], rows[2]["rows_kept"]) == (1, 1, True)
    assert _broadcasts(changes) == 0


def test_maintenance_sends_no_inventory_through_the_driver(spark):
    inventories, later = _inventories(spark), UTC_DAY + dt.timedelta(days=9)
    audits = maintenance.table_maintenance(*inventories, later, later, "s3a://lake")
    assert audits.collect() == [("shop.events", 1, 1, 1, 1, 1, "ok")]
    assert _broadcasts(audits) == 0
    assert _broadcasts(maintenance.missing_files(*inventories)) == 0
