"""Batch jobs that read and replace lake tables.

Each job takes DataFrames or paths and the locations it writes, so the same
code runs on a laptop folder and on shared storage. Tables are Parquet
folders or catalog tables, replaced as a whole -- or, for tables laid out by
event date, day by day -- which makes every job safe to rerun. Exports and
per-rule reports are written by the executors; only small verdicts reach the
driver.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.money import exact_sum, merge_money, money_parts
from cartwheel.functions.ranking import rank_top
from cartwheel.functions.times import parse_event_time
from cartwheel.operators import live, profile, quality, refine, sales
from cartwheel.operators.maintenance import LARGE_FRACTION, TARGET_FILE_BYTES
from cartwheel.operators.quality import QualityGateError
from cartwheel.operators.quantiles import exact_quantiles
from cartwheel.plans.extracts import export_gold, read_gold_extracts
from cartwheel.sources.csv_io import read_feed, write_whole_feed
from cartwheel.sources.files import path_exists
from cartwheel.sources.lake import file_count, is_path, read_any, read_first_existing, replace_table


def _replace(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    replace_table(df, target, partition_by)


# --- Silver -----------------------------------------------------------------

# Partition column of a Silver table laid out by event date.
EVENT_DATE = "event_date"


def silver_rebuild(spark: SparkSession, bronze: DataFrame, silver_path: str,
                   partition_by_date: bool = False) -> DataFrame:
    """Rebuild Silver from all of Bronze and replace the table.

    Returns the table as written. A rerun on the same Bronze gives the same
    rows apart from ``processed_at``. With ``partition_by_date`` the table
    is laid out in one folder per UTC event date (an extra ``event_date``
    column, null for unparseable times), so jobs filtering on a day range
    read only those folders.
    """
    silver = refine.clean_events(bronze)
    if partition_by_date:
        silver = silver.withColumn(EVENT_DATE, F.to_date("event_timestamp"))
        _replace(silver, silver_path, [EVENT_DATE])
    else:
        _replace(silver, silver_path)
    return read_any(spark, silver_path)


# --- Gold -------------------------------------------------------------------

@dataclass(frozen=True)
class GoldPaths:
    """Where the Gold tables and their CSV extracts live.

    ``root`` is a storage folder (tables are folders under it) or a catalog
    namespace (tables are ``namespace.table``); the CSV extracts go to
    ``exports_dir``, by default ``<root>/exports`` for a folder.
    """

    root: str
    exports_dir: str | None = None

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}" if is_path(self.root) else f"{self.root}.{name}"

    @property
    def hourly(self) -> str:
        return self._table("gold_category_sales")

    @property
    def products(self) -> str:
        return self._table("gold_top_products")

    @property
    def users(self) -> str:
        return self._table("gold_user_stats")

    @property
    def days(self) -> tuple[str, str, str]:
        """Tables with a partition per event day: hourly sales, and the parts of the product and user tables."""
        return self._table("gold_category_sales_by_day"), self._table("product_sales_by_day"), self._table("user_sales_by_day")

    @property
    def exports(self) -> str:
        if self.exports_dir:
            return self.exports_dir
        if not is_path(self.root):
            raise ValueError("give exports_dir when the Gold tables live in a catalog")
        return f"{self.root}/exports"


def gold_rebuild(spark: SparkSession, silver: DataFrame, gold: GoldPaths) -> DataFrame:
    """Replace the hourly, product and user Gold tables and their extracts.

    The extracts are taken from the written tables, so Silver is scanned once
    per table and never again for the exports. Returns the hourly table.
    """
    purchases = sales.purchases_only(silver)
    _replace(sales.hourly_category_sales(purchases), gold.hourly)
    _replace(sales.product_sales(purchases), gold.products)
    _replace(sales.user_stats(purchases), gold.users)
    hourly = read_any(spark, gold.hourly)
    export_gold(spark, hourly, read_any(spark, gold.products), read_any(spark, gold.users),
                gold.exports)
    return hourly


def _money_partials(price: str = "price") -> list:
    return [*money_parts(price), F.count(F.lit(1)).alias("n")]


def _money_total(alias: str):
    return merge_money().alias(alias)


def replace_days(df: DataFrame, target: str, emptied: list[str | None] | None, day_col: str = EVENT_DATE) -> DataFrame:
    """Replace the days of a table that ``df`` holds, and empty those in ``emptied``; all days if that is None.

    ``target`` is a storage path or a catalog name, with a partition per day.
    Returns the whole table.
    """
    spark = df.sparkSession
    df = df.select(*(c for c in df.columns if c != day_col), day_col)
    if emptied is None:
        _replace(df, target, [day_col])
    elif not is_path(target):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        df.write.mode("overwrite").insertInto(target)
        for day in emptied:
            value = "NULL" if day is None else f"'{day}'"
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({day_col} = {value})")
    else:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(target)
        for day in emptied:  # a dynamic overwrite leaves days without rows as they were
            folder = f"{target}/{day_col}={day or '__HIVE_DEFAULT_PARTITION__'}"
            if path_exists(spark, folder):
                df.where(F.lit(False)).drop(day_col).write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(target) if is_path(target) else spark.table(target)


def gold_rebuild_days(spark: SparkSession, silver: DataFrame, gold: GoldPaths,
                      days: list[str] | None = None) -> DataFrame:
    """Refresh Gold from the Silver days that changed, not from all of Silver.

    ``silver`` is a Silver table laid out by event date (``silver_rebuild``
    with ``partition_by_date``); ``days`` are the event dates to refresh
    (all when None; a ``None`` among them stands for rows whose time did not
    parse). Only those days' folders are read and only those days' folders
    of the day-partitioned Gold tables are replaced (a day that has no
    purchases any more ends up empty):

    * hourly category sales, by day (an hour lies in one day);
    * per-day product partials (exact cents, a non-finite flag, units);
    * per-day user partials with a mergeable HyperLogLog sketch of sessions.

    The all-time product and user tables are then re-aggregated from the
    partials, which are far smaller than Silver, and replaced.
    Returns the hourly table.
    """
    if EVENT_DATE not in silver.columns:
        raise ValueError("refreshing by day needs a Silver laid out by event date "
                         "(silver_rebuild with partition_by_date=True)")
    purchases = sales.purchases_only(silver)
    if days is not None:
        dated = [d for d in days if d is not None]
        wanted = F.col(EVENT_DATE).isin([F.lit(d).cast("date") for d in dated]) if dated else F.lit(False)
        if len(dated) < len(days):
            wanted = wanted | F.col(EVENT_DATE).isNull()
        purchases = purchases.where(wanted)
    emptied = None
    if days is not None:
        filled = {r[0] for r in purchases.select(F.col(EVENT_DATE).cast("string")).distinct().collect()}
        emptied = [d for d in days if d not in filled]
    hourly_path, product_days, user_days = gold.days
    hourly = sales.hourly_category_sales(purchases).withColumn(EVENT_DATE, F.to_date("hour_start"))
    hourly = replace_days(hourly, hourly_path, emptied)
    by_product = replace_days(purchases.groupBy(EVENT_DATE, "product_id", "category").agg(*_money_partials()),
                               product_days, emptied)
    by_user = replace_days(purchases.groupBy(EVENT_DATE, "user_id").agg(
        *_money_partials(), F.hll_sketch_agg("session_id").alias("sessions")), user_days, emptied)
    products = by_product.groupBy("product_id", "category").agg(
        _money_total("total_revenue"), F.sum("n").alias("units_sold"))
    users = by_user.groupBy("user_id").agg(
        _money_total("total_spend"), F.sum("n").alias("purchase_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("session_count"))
    _replace(products, gold.products)
    _replace(users, gold.users)
    return hourly


def gold_csv_export(spark: SparkSession, silver: DataFrame, exports_dir: str) -> DataFrame:
    """Write the Gold extracts from Silver; returns the product extract read back."""
    purchases = sales.purchases_only(silver)
    version = export_gold(spark, sales.hourly_category_sales(purchases), sales.product_sales(purchases),
                          sales.user_stats(purchases), exports_dir)
    return read_gold_extracts(spark, exports_dir, version)[1]


# --- Quality ----------------------------------------------------------------

def record_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write a quality report (one small row per rule) and read it back."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_quality(spark: SparkSession, silver: DataFrame, report_path: str,
                  rules=quality.SILVER_RULES) -> DataFrame:
    """Evaluate the suite, record the report, and raise when a rule fails.

    Raises :class:`~cartwheel.operators.quality.QualityGateError`, carrying
    the recorded report, so a scheduler sees the run fail.
    """
    report = record_report(spark, quality.quality_report(silver, rules), report_path)
    failed = report.where(~F.col("success")).count()
    if failed:
        raise QualityGateError(report, failed)
    return report


def check_gold_quality(spark: SparkSession, gold: GoldPaths, report_path: str) -> DataFrame:
    """Evaluate the rules of the three Gold tables, record the report, and raise when one fails.

    A rule is checked on every row of its table; all counts of a table come from one scan.
    """
    reports = [quality.quality_report(read_any(spark, table), rules).select(F.lit(name).alias("table_name"), "*")
               for table, (name, rules) in zip((gold.hourly, gold.products, gold.users), quality.GOLD_RULES.items(), strict=True)]
    report = record_report(spark, reports[0].unionByName(reports[1]).unionByName(reports[2]), report_path)
    failed = report.where(~F.col("success")).count()
    if failed:
        raise QualityGateError(report, failed)
    return report


def enforce_verdict(spark: SparkSession, silver: DataFrame, verdict_path: str,
                    rules=quality.SILVER_RULES) -> DataFrame:
    """Record the suite's single verdict, then raise when any rule fails."""
    verdict = record_report(spark, quality.quality_verdict(quality.quality_report(silver, rules)), verdict_path)
    failed = verdict.first().failed_rules
    if failed:
        raise QualityGateError(verdict, failed)
    return verdict


def quarantine_violations(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Write every rule-breaking Silver row to a quarantine table; return it."""
    _replace(quality.quality_violations(silver), path)
    return read_any(spark, path)


def gated_refresh(spark: SparkSession, bronze: DataFrame, silver_path: str, gold: GoldPaths,
                  report_path: str, rules=quality.SILVER_RULES) -> DataFrame:
    """Rebuild Silver, gate on the quality suite, then rebuild Gold.

    Silver is replaced first; the suite's counts are observed on the rows as
    they are written (``Observation``), so the gate costs no second scan of
    Silver. Gold is rebuilt only when every rule passes; otherwise it is
    left as it was and :class:`QualityGateError` is raised after the report
    is recorded. Returns the report.
    """
    observed = Observation("silver_quality")
    _replace(refine.clean_events(bronze).observe(observed, *quality.rule_counts(rules)), silver_path)
    silver = read_any(spark, silver_path)
    report = record_report(spark, quality.report_from_counts(spark, observed.get, rules), report_path)
    failed = report.where(~F.col("success")).count()
    if failed:
        raise QualityGateError(report, failed)
    gold_rebuild(spark, silver, gold)
    return report


# --- Bronze checks ----------------------------------------------------------

def bronze_verify(spark: SparkSession, names: list[str], k: int = 5) -> DataFrame:
    """Find Bronze under the first existing name, count it, show the latest ``k``."""
    _, bronze = read_first_existing(spark, names)
    return profile.bronze_verify(bronze, k)


def quarantine_messages(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the messages that can never reach Silver to a quarantine table; return it."""
    _replace(refine.undecodable_messages(messages), path)
    return read_any(spark, path)


def ingest_lag(spark: SparkSession, messages: DataFrame, lags_path: str) -> DataFrame:
    """How long after their event time messages reached the broker, per UTC day of arrival and platform.

    The decoded lags are written to ``lags_path`` first, so each payload is
    parsed once. Columns: messages, those with an event time (``timed``), and the exact
    median, 95th percentile and maximum of their lag in seconds, negative where the event time is later.
    """
    decoded = refine.decode_events(messages, keep=["broker_time"])
    lag = F.unix_micros("broker_time") - F.unix_micros(parse_event_time("event_timestamp"))
    _replace(decoded.select(F.to_date("broker_time").alias("broker_day"), "platform", lag.alias("lag")), lags_path)
    lags = read_any(spark, lags_path)
    figures = exact_quantiles(lags, ["broker_day", "platform"], "lag", [50, 95])
    counts = lags.groupBy("broker_day", "platform").agg(F.count(F.lit(1)).alias("messages"))
    seconds = [(F.col(c) / F.lit(1e6)).alias(name) for c, name in (("p50", "p50_lag"), ("p95", "p95_lag"), ("largest", "max_lag"))]
    same = F.col("c.broker_day").eqNullSafe(F.col("f.broker_day")) & F.col("c.platform").eqNullSafe(F.col("f.platform"))
    return counts.alias("c").join(figures.alias("f"), same, "left").select(
        "c.broker_day", "c.platform", "messages", F.coalesce("timed", F.lit(0).cast("bigint")).alias("timed"), *seconds)


# --- Compaction -------------------------------------------------------------

@dataclass(frozen=True)
class CompactionResult:
    """Outcome of a compaction: file counts and the rewritten copy."""

    files_before: int
    files_after: int
    input_bytes: int
    table: DataFrame


def _total_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(root).getLength())


def compact_table(spark: SparkSession, source_path: str, dest_path: str,
                  target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Rewrite a Parquet table into files near ``target_bytes`` at a new location.

    The scan itself packs small files together up to the target, and each
    pack is written as one file, or as several where a large file holds more rows
    than the target by the table's average: rows are not shuffled, and those of a
    file keep their order. Where the new files turn out larger than the old ones, because
    those were packed more tightly, they are written again from smaller packs.
    The multiset of rows is unchanged, and the source is only read.
    """
    before, size = file_count(spark, source_path), _total_bytes(spark, source_path)
    packing = spark.newSession()  # with settings of its own
    packing.conf.set("spark.sql.files.openCostInBytes", "0")
    packing.conf.set("spark.sql.files.minPartitionNum", "1")
    rows = packing.read.parquet(source_path).count()  # from the files' footers
    pack, mode = target_bytes, "errorifexists"
    while True:
        packing.conf.set("spark.sql.files.maxPartitionBytes", str(pack))
        most = max(1, round(1.25 * rows * pack / max(1, size)))
        packing.read.parquet(source_path).write.mode(mode).option("maxRecordsPerFile", most).parquet(dest_path)
        growth = _total_bytes(spark, dest_path) / max(1, size)
        if growth * pack <= LARGE_FRACTION * target_bytes:
            break
        pack, mode = int(target_bytes / growth), "overwrite"
    return CompactionResult(before, file_count(spark, dest_path), size, spark.read.parquet(dest_path))


# --- Feed -------------------------------------------------------------------

def feed_csv_roundtrip(spark: SparkSession, feed: DataFrame, feed_dir: str) -> DataFrame:
    """Write the feed as one headerless CSV folder per batch id and read it back."""
    write_whole_feed(feed, feed_dir)
    return read_feed(spark, feed_dir)


# --- Dashboard --------------------------------------------------------------

def dashboard_refresh(feed: DataFrame, hourly: DataFrame, products: DataFrame, users: DataFrame,
                      k: int = 10) -> DataFrame:
    """One refresh of the live dashboard, as a single long table of panels.

    Panels from the feed: ``kpi`` (revenue, transactions, active users),
    ``category`` (revenue per category) and ``latest`` (newest purchases).
    Panels from the Gold extracts: ``hour`` (revenue per hour, with its
    transactions), ``top_product`` and ``top_user`` (ranks 1..k).
    Columns: panel, rank, label, value, detail.
    """
    kpis = live.live_kpis(feed)
    def kpi(rank: int, label: str, value: str):
        return F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"),
                        F.col(value).cast("double").alias("value"))

    kpi_rows = kpis.select(F.inline(F.array(
        kpi(1, "total_revenue", "total_revenue"), kpi(2, "transactions", "transactions"),
        kpi(3, "active_users", "active_users"),
    ))).select(F.lit("kpi").alias("panel"), "rank", "label", "value",
               F.lit(None).cast("string").alias("detail"))
    categories = live.live_category_revenue(feed).select(
        F.lit("category").alias("panel"), F.lit(None).cast("int").alias("rank"),
        F.col("category").alias("label"), F.col("total_revenue").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    latest = live.latest_purchases(feed, k).select(
        F.lit("latest").alias("panel"), "rank", F.col("category").alias("label"),
        F.col("price").alias("value"),
        F.concat_ws(" ", F.col("event_timestamp"), F.col("user_id")).alias("detail"))
    hours = hourly.groupBy("hour_start").agg(
        exact_sum("total_revenue").alias("value"), F.sum("total_transactions").alias("n")).select(
        F.lit("hour").alias("panel"), F.lit(None).cast("int").alias("rank"),
        F.date_format("hour_start", "yyyy-MM-dd HH:mm").alias("label"), "value",
        F.col("n").cast("string").alias("detail"))
    top_p = rank_top(products, [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_first(),
                                F.col("category").asc_nulls_first()], k).select(
        F.lit("top_product").alias("panel"), "rank", F.col("product_id").alias("label"),
        F.col("total_revenue").alias("value"), F.col("category").alias("detail"))
    top_u = rank_top(users, [F.col("total_spend").desc(), F.col("user_id").asc_nulls_first()], k).select(
        F.lit("top_user").alias("panel"), "rank", F.col("user_id").alias("label"),
        F.col("total_spend").alias("value"),
        F.col("purchase_count").cast("string").alias("detail"))
    return kpi_rows.unionByName(categories).unionByName(latest).unionByName(hours).unionByName(top_p).unionByName(top_u)


# Seconds between dashboard refreshes.
DASHBOARD_REFRESH_SECONDS = 10


def refresh_dashboard(spark: SparkSession, feed_path: str, exports_dir: str, out_path: str,
                      interval: float = DASHBOARD_REFRESH_SECONDS, refreshes: int | None = None,
                      k: int = 10) -> int:
    """Re-read the feed and the Gold extracts every ``interval`` seconds and replace the
    dashboard's panel table at ``out_path`` (one small table, written by the
    executors). Stops after ``refreshes`` rounds when given; returns the
    number of refreshes done.
    """
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        feed = read_feed(spark, feed_path)
        extracts = read_gold_extracts(spark, exports_dir)
        dashboard_refresh(feed, *extracts, k).coalesce(1).write.mode("overwrite").parquet(out_path)
        done += 1
        if refreshes is not None and done >= refreshes:
            break
        time.sleep(max(0.0, interval - (time.monotonic() - started)))
    return done
