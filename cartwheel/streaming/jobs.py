"""The streaming jobs.

* :func:`bronze_ingest` -- broker messages -> Bronze, decoded, nothing filtered.
* :func:`silver_stream` -- Bronze -> Silver with exact stream deduplication;
  each micro-batch is written once into the folder of its batch id and its
  purchases are appended to the dashboard feed the same way.
* :func:`gold_stream`  -- Silver purchases -> 10-minute category sales,
  appended once a window closes behind the watermark.
* :func:`dedup_stream`, :func:`dedup_within_watermark_stream` -- stream
  deduplication on its own (unbounded or watermark-bounded state).
* :func:`live_kpis_stream` -- running dashboard totals and distinct buyers
  over the feed.

Every table may be a storage path or a catalog name. All sinks are idempotent
per micro-batch: file sinks commit through their own log, and ``foreachBatch``
writers keep one partition per batch id, noted when complete, so a micro-batch
run again after a failure is stored once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.money import as_takings, exact_sum, merge_money, money_parts, takings_parts
from cartwheel.functions.times import parse_event_time
from cartwheel.operators import refine, sales
from cartwheel.sources.csv_io import write_feed
from cartwheel.sources.files import path_exists, read_note, write_note
from cartwheel.sources.lake import create_namespace, is_path, read_any
from cartwheel.sources.schemas import EVENT_FIELDS
from cartwheel.streaming.sources import run, run_into

SILVER_BATCH_COL = "silver_batch"
WATERMARK_DELAY = "10 minutes"


# --- Bronze -----------------------------------------------------------------

def bronze_ingest(spark: SparkSession, messages: DataFrame, bronze_path: str | None, checkpoint: str,
                  trigger: dict | None = None, table_name: str | None = None) -> StreamingQuery:
    """Decode a stream of broker messages into the Bronze table.

    Broker metadata is dropped and nothing is filtered. With ``table_name``
    (``namespace.table``) the namespace and table are created in the catalog
    when missing; otherwise ``bronze_path`` is a Parquet file sink.
    """
    decoded = refine.decode_events(messages, value_col="value")
    writer = decoded.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return run_into(spark, writer, trigger, table_name or bronze_path)


# --- Silver -----------------------------------------------------------------

def clean_stream(bronze: DataFrame) -> DataFrame:
    """Streaming Silver: the batch cleaning steps plus exact stream dedup.

    ``dropDuplicates`` without a watermark keeps every event id ever seen in
    the checkpointed state store, so an id is emitted only in the
    micro-batch where it first arrives, however late its copies come.
    ``processed_at`` is the micro-batch's time.
    """
    cleaned = refine.drop_null_event_ids(bronze)
    cleaned = refine.parse_event_times(cleaned)
    cleaned = refine.default_missing_prices(cleaned)
    cleaned = refine.stamp_processed_at(cleaned)
    return cleaned.dropDuplicates(["event_id"])


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(read_note(spark, f"{checkpoint}/metadata"))["id"]


def _check_owner(target: str, owner: str, stream: str, checkpoint: str) -> None:
    if owner != stream:
        raise RuntimeError(
            f"{target} was written by stream {owner}, whose checkpoint is not {checkpoint}: "
            "restore that checkpoint, or start with a new table")


class BatchLog:
    """Which micro-batches of a stream a table holds in full.

    Batch ids start at 0 again when a stream gets a new checkpoint, so the
    table keeps the id of the stream that writes it, and another stream is
    refused rather than taken for a replay. Each batch is noted after its
    write has ended: a batch without a note may be stored in part and is
    written again, one with a note is left alone, so that streams reading the
    table do not meet its rows under new file names.
    """

    def __init__(self, path: str, checkpoint: str):
        self.path, self.checkpoint, self.checked = path, checkpoint, False

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        if not self.checked:
            stream = _stream_id(spark, self.checkpoint)
            owner = read_note(spark, f"{self.path}/_stream")
            if owner is None:
                write_note(spark, f"{self.path}/_stream", stream)
            _check_owner(self.path, owner or stream, stream, self.checkpoint)
            self.checked = True
        return path_exists(spark, f"{self.path}/_done/{batch_id}")

    def write(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(SILVER_BATCH_COL).parquet(self.path)

    def add(self, spark: SparkSession, batch_id: int) -> None:
        write_note(spark, f"{self.path}/_done/{batch_id}", "")


class TableLog:
    """The same for a catalog table, whose properties name its stream and the last batch stored in full.

    A stream runs its batches one after the other, so all up to that one are
    stored. The table is made at the first batch, with a partition per batch.
    """

    STREAM, LAST = "cartwheel.stream", "cartwheel.last_batch"

    def __init__(self, name: str, checkpoint: str):
        self.name, self.checkpoint = name, checkpoint

    def _properties(self, spark: SparkSession) -> dict[str, str]:
        if not spark.catalog.tableExists(self.name):
            return {}
        return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def _note(self, spark: SparkSession, key: str, value: str) -> None:
        spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{key}' = '{value}')")

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        properties = self._properties(spark)
        if self.STREAM in properties:
            _check_owner(self.name, properties[self.STREAM], _stream_id(spark, self.checkpoint), self.checkpoint)
        return int(properties.get(self.LAST, -1)) >= batch_id

    def write(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        if not spark.catalog.tableExists(self.name):
            create_namespace(spark, self.name)
            rows.where(F.lit(False)).write.partitionBy(SILVER_BATCH_COL).saveAsTable(self.name)
        if self.STREAM not in self._properties(spark):
            self._note(spark, self.STREAM, _stream_id(spark, self.checkpoint))
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")  # of the stream's own session
        rows.write.mode("overwrite").insertInto(self.name)

    def add(self, spark: SparkSession, batch_id: int) -> None:
        self._note(spark, self.LAST, str(batch_id))


def batch_log(target: str, checkpoint: str) -> BatchLog | TableLog:
    """The log of a table given as a storage path or a catalog name."""
    return BatchLog(target, checkpoint) if is_path(target) else TableLog(target, checkpoint)


def _write_batch(df: DataFrame, log: BatchLog | TableLog, batch_id: int) -> bool:
    """Write a micro-batch's rows into the partition of its batch id, unless it is stored in full."""
    if log.has(df.sparkSession, batch_id):
        return False
    log.write(df.withColumn(SILVER_BATCH_COL, F.lit(batch_id).cast("bigint")))
    log.add(df.sparkSession, batch_id)
    return True


def silver_batch_writer(silver_path: str, checkpoint: str, feed_path: str | None, counts_path: str | None):
    """The ``foreachBatch`` function of the Silver stream.

    It persists the micro-batch, replaces its batch-id folder in Silver,
    replaces its batch-id folder of the purchase feed, and records the
    batch's row and purchase counts in the batch-id folder of a counts table.
    """
    silver, feed, counts = (batch_log(path, checkpoint) if path else None for path in (silver_path, feed_path, counts_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not _write_batch(batch, silver, batch_id):
                # Already stored; the batch still has to run so that its
                # deduplication state is committed.
                batch.write.format("noop").mode("overwrite").save()
            if feed and not feed.has(batch.sparkSession, batch_id):
                rows = sales.purchase_feed_rows(sales.purchases_only(batch))
                write_feed(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), feed_path)
                feed.add(batch.sparkSession, batch_id)
            if counts:
                _write_batch(batch.agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count_if(F.col("event_type") == "purchase").alias("purchases")), counts, batch_id)
        finally:
            batch.unpersist()
    return process


BATCH_METRIC = "silver_batch"


def silver_stream(spark: SparkSession, bronze: DataFrame, silver_path: str, checkpoint: str,
                  feed_path: str | None = None, counts_path: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the Silver stream over a Bronze stream.

    The Silver and counts tables may be catalog tables; the feed is a folder of CSV files.
    Each micro-batch's row and purchase counts are also reported as the
    observed metric ``silver_batch`` in the query's progress.
    """
    observed = clean_stream(bronze).observe(
        BATCH_METRIC, F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    writer = observed.writeStream \
        .foreachBatch(silver_batch_writer(silver_path, checkpoint, feed_path, counts_path)) \
        .option("checkpointLocation", checkpoint)
    return run(writer, trigger)


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """Per-micro-batch ``silver_batch`` metrics from the query's recent progress."""
    out = []
    for progress in query.recentProgress:
        metric = (progress.observedMetrics or {}).get(BATCH_METRIC)
        if metric is not None:
            out.append({"batch_id": progress.batchId, **metric.asDict()})
    return out


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver as written by the stream, without the batch-id column."""
    return read_any(spark, silver_path).drop(SILVER_BATCH_COL)


# --- Gold -------------------------------------------------------------------

def gold_windows(silver: DataFrame, width: str = sales.WINDOW_WIDTH, delay: str = WATERMARK_DELAY,
                 exact: bool = False) -> DataFrame:
    """Streaming 10-minute category sales behind an event-time watermark.

    Only purchases move the watermark. In append mode each window and
    category is emitted once, when the watermark passes the window's end;
    purchases arriving for an already closed window are dropped. For exact
    distinct buyers the state holds one small row per window, category and
    buyer, spread over all state partitions; closed windows are then merged.
    """
    purchases = sales.purchases_only(silver).withWatermark("event_timestamp", delay)
    window = F.window("event_timestamp", width).alias("w")
    if exact:
        per_buyer = purchases.groupBy(window, "category", "user_id") \
            .agg(*money_parts("price"), F.count(F.lit(1)).alias("bought"))
        totals = per_buyer.groupBy("w", "category").agg(
            merge_money().alias("total_revenue"), F.sum("bought").alias("total_transactions"),
            F.count("user_id").alias("unique_buyers"))
    else:
        totals = purchases.groupBy(window, "category").agg(
            exact_sum("price").alias("total_revenue"), F.count(F.lit(1)).alias("total_transactions"),
            F.approx_count_distinct("user_id", sales.DEFAULT_RSD).alias("unique_buyers"))
    return totals.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "category",
                "total_revenue", "total_transactions", "unique_buyers")


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent
    progress. Spark counts them after each task's partial aggregation, so
    several late purchases of a window and category may count as one."""
    return sum(op.numRowsDroppedByWatermark for progress in query.recentProgress
               for op in progress.stateOperators)


def gold_stream(spark: SparkSession, silver: DataFrame, gold_path: str, checkpoint: str,
                exact: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Start the Gold window stream into a folder of Parquet files or a catalog table."""
    writer = gold_windows(silver, exact=exact).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return run_into(spark, writer, trigger, gold_path)


def late_purchase_counts(spark: SparkSession, silver: DataFrame, counts_path: str, checkpoint: str,
                         width: str = sales.WINDOW_WIDTH, delay: str = WATERMARK_DELAY,
                         trigger: dict | None = None) -> StreamingQuery:
    """Record for each micro-batch of Silver how many purchases come too late for the Gold windows.

    Runs beside the Gold stream, with the same trigger and input. Spark's own
    figure counts groups of rows after a partial aggregation; this one counts
    each purchase. The state is the greatest purchase time so far: each
    batch stores it with its counts and reads that of the batch before, so a
    restart or a replayed batch goes on from the right place.

    ``counts_path`` gets a row per micro-batch: ``first_processed_at`` of its
    rows, ``purchases`` with an event time, ``dropped_rows`` among them, whose
    window ends at or before the watermark, and ``latest_purchase``.
    """
    log = BatchLog(counts_path, checkpoint)

    def record(batch: DataFrame, batch_id: int) -> None:
        before = F.lit(None).cast("timestamp")
        if batch_id:
            before = F.lit(batch.sparkSession.read.parquet(f"{counts_path}/{SILVER_BATCH_COL}={batch_id - 1}").first()["latest_purchase"]).cast("timestamp")
        bought_at = F.when(F.col("event_type") == sales.PURCHASE, F.col("event_timestamp"))
        closed = F.window("bought_at", width).end <= before - F.expr(f"INTERVAL {delay}")
        timed = batch.select("processed_at", bought_at.alias("bought_at"))
        late = timed.where(F.col("bought_at").isNotNull()).where(closed).agg(F.count(F.lit(1)).alias("dropped_rows"))
        counts = timed.agg(F.min("processed_at").alias("first_processed_at"), F.count("bought_at").alias("purchases"),
                           F.greatest(F.max("bought_at"), before).alias("latest_purchase"))
        _write_batch(counts.withColumn("dropped_rows", late.scalar()), log, batch_id)

    return run(silver.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint), trigger)


# --- Deduplication ----------------------------------------------------------

def dedup_stream(spark: SparkSession, bronze: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Bronze rows with an id, each id emitted once for the life of the query."""
    deduped = refine.drop_null_event_ids(bronze).dropDuplicates(["event_id"])
    writer = deduped.writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", checkpoint)
    return run(writer, trigger, out_path)


def dedup_within_watermark_stream(spark: SparkSession, bronze: DataFrame, out_path: str,
                                  checkpoint: str, delay: str = "1 hour",
                                  trigger: dict | None = None) -> StreamingQuery:
    """Bronze rows with an id, deduplicated only within an event-time watermark.

    State is bounded: an id is forgotten once the watermark passes its event
    time plus ``delay``, after which a late copy is emitted again, and a late
    first-seen event behind the watermark is dropped. Rows whose event time
    does not parse are keyed on their arrival time instead.
    """
    timed = refine.drop_null_event_ids(bronze).withColumn(
        "_event_time", F.coalesce(parse_event_time("event_timestamp"), F.current_timestamp()))
    deduped = timed.withWatermark("_event_time", delay) \
        .dropDuplicatesWithinWatermark(["event_id"]).select(*EVENT_FIELDS)
    writer = deduped.writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", checkpoint)
    return run(writer, trigger, out_path)


# --- Live dashboard totals --------------------------------------------------

def _buyer(feed: DataFrame) -> DataFrame:
    # A CSV feed reads empty text back as null, so empty ids are not buyers.
    return feed.where(F.col("user_id").isNotNull() & (F.col("user_id") != F.lit("")))


def running_totals(feed: DataFrame) -> DataFrame:
    """Running revenue (NaN ignored) and rows over a feed stream.

    A key-less streaming aggregate: each task adds up its rows before the
    single-row state is updated.
    """
    return feed.agg(*takings_parts("price"), F.count(F.lit(1)).alias("transactions"))


def buyer_first_seen(feed: DataFrame) -> DataFrame:
    """Per buyer, the first and the latest micro-batch time it appeared in.

    A streaming aggregate keyed by buyer, so each task collapses a buyer's
    rows (however many a hot buyer has) to one before the shuffle. In
    update mode a micro-batch emits the buyers it saw; those whose first and
    latest time are this batch's time are new.
    """
    seen = _buyer(feed).select("user_id", F.current_timestamp().alias("seen_at"))
    return seen.groupBy("user_id").agg(F.min("seen_at").alias("first_seen"),
                                       F.max("seen_at").alias("last_seen"))


def live_kpis_stream(spark: SparkSession, feed: DataFrame, buyers_feed: DataFrame, out_path: str,
                     checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the live dashboard totals up to date; returns the two queries.

    ``feed`` and ``buyers_feed`` are two streams over the same feed source
    (one per query). The totals query replaces a one-row ``totals`` table
    each micro-batch; the buyers query records each micro-batch's count of
    new buyers once, in the folder of its batch id. :func:`read_live_kpis`
    combines them.
    """
    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_path}/totals")

    log = BatchLog(f"{out_path}/new_buyers", f"{checkpoint}/buyers")

    def record_new_buyers(batch: DataFrame, batch_id: int) -> None:
        new = batch.agg(F.count_if(F.col("first_seen") == F.col("last_seen")).alias("new_buyers"))
        if not _write_batch(new, log, batch_id):
            batch.write.format("noop").mode("overwrite").save()

    totals = running_totals(feed).writeStream.outputMode("complete").foreachBatch(replace_totals) \
        .option("checkpointLocation", f"{checkpoint}/totals")
    buyers = buyer_first_seen(buyers_feed).writeStream.outputMode("update") \
        .foreachBatch(record_new_buyers).option("checkpointLocation", f"{checkpoint}/buyers")
    return [run(totals, trigger), run(buyers, trigger)]


def read_live_kpis(spark: SparkSession, out_path: str) -> DataFrame:
    """One row: revenue, transactions and distinct buyers seen so far."""
    buyers = spark.read.parquet(f"{out_path}/new_buyers").agg(F.sum("new_buyers")).scalar()
    return spark.read.parquet(f"{out_path}/totals").select(
        as_takings(F.col("cents"), F.col("beyond")).alias("total_revenue"),
        F.col("transactions").cast("bigint").alias("transactions"),
        F.coalesce(buyers, F.lit(0)).cast("bigint").alias("active_users"))
