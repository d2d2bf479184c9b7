"""Lake table maintenance audits, as set-based Spark jobs over inventories.

Inputs are three inventories of the lake: committed snapshots per table
(``table_snapshots``), the data files each snapshot references
(``snapshot_files``) and the files found in storage (``file_listing``). The
audits return candidates; they delete nothing.

Every step joins or groups on a unique or near-unique key (snapshot id, file
path), so no single table -- however many snapshots or files it has -- lands
in one task as raw rows; per-table results are aggregates with a partial step
before the shuffle. No side of a join is broadcast: file paths compress so well
that an inventory of 10 MB on disk, which Spark would take for small, can fill the
driver's memory once it is read.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default compaction target: 512 MiB files.
TARGET_FILE_BYTES = 512 * 1024 * 1024
# Files below this fraction of the target, or above the upper one, are rewritten.
SMALL_FRACTION = 0.75
LARGE_FRACTION = 1.8
# Rewrite only when at least this many files qualify (or any file is too large).
MIN_CANDIDATES = 5


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp")


def _shuffled(side: DataFrame) -> DataFrame:
    """A side of a join whose rows meet the other's in a shuffle, never on the driver."""
    return side.hint("merge")


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per table, the snapshot with the latest commit (ties: largest id).

    Two hash aggregates around a join on (table, commit time): the latest
    commit time per table, then the largest id among the snapshots committed
    at that time. The join key includes the time, so a table with very many
    snapshots is spread over many tasks.
    """
    latest = snapshots.groupBy("table_name").agg(F.max("committed_at").alias("committed_at"))
    return snapshots.select("table_name", "committed_at", "snapshot_id") \
        .join(_shuffled(latest), ["table_name", "committed_at"]) \
        .groupBy("table_name").agg(F.max("snapshot_id").alias("current_snapshot_id"))


def expired_snapshots(snapshots: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Snapshots committed before ``cutoff`` that are not their table's current one."""
    current = current_snapshots(snapshots).select(F.col("current_snapshot_id").alias("snapshot_id"))
    return snapshots.where(F.col("committed_at") < _ts(cutoff)) \
        .join(_shuffled(current), "snapshot_id", "left_anti") \
        .select("snapshot_id", "table_name", "committed_at")


def _flag_expiring(snapshots: DataFrame, cutoff) -> DataFrame:
    expiring = expired_snapshots(snapshots, cutoff).select("snapshot_id", F.lit(True).alias("expiring"))
    return snapshots.select("snapshot_id", "table_name").join(_shuffled(expiring), "snapshot_id", "left") \
        .select("snapshot_id", "table_name", F.coalesce("expiring", F.lit(False)).alias("expiring"))


def expired_files(snapshots: DataFrame, snapshot_files: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Files that only expiring snapshots reference, so expiry would free them.

    Listings of snapshots missing from the snapshot inventory are ignored.
    Each path reports the smallest table name and the largest size listed.
    """
    listed = snapshot_files.select("snapshot_id", "file_path", "file_size_bytes") \
        .join(_shuffled(_flag_expiring(snapshots, cutoff)), "snapshot_id")
    # Hash-aggregate the listings per (path, table) first; the smallest table
    # name (a string, which needs a sort-based aggregate) is then taken over
    # one row per pair instead of one per listing.
    per_pair = listed.groupBy("file_path", "table_name").agg(
        F.bool_or("expiring").alias("by_expiring"),
        F.bool_or(~F.col("expiring")).alias("by_kept"),
        F.max("file_size_bytes").alias("file_size_bytes"))
    per_path = per_pair.groupBy("file_path").agg(
        F.bool_or("by_expiring").alias("by_expiring"),
        F.bool_or("by_kept").alias("by_kept"),
        F.min("table_name").alias("table_name"),
        F.max("file_size_bytes").alias("file_size_bytes"))
    return per_path.where(F.col("by_expiring") & ~F.col("by_kept")) \
        .select("file_path", "table_name", "file_size_bytes")


def _locate(path: Column, root: str) -> tuple[Column, Column]:
    """(table name, path inside the table folder) of a stored file."""
    pattern = "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/([^/]+)/(.*)$"
    ns = F.regexp_extract(path, pattern, 1)
    table = F.when(ns != "", F.concat(ns, F.lit("."), F.regexp_extract(path, pattern, 2)))
    inside = F.when(ns != "", F.regexp_extract(path, pattern, 3)).otherwise(path)
    return table, inside


def orphan_files(listing: DataFrame, snapshot_files: DataFrame, older_than: dt.datetime | str,
                 root: str, with_table: bool = False) -> DataFrame:
    """Stored files no snapshot references, modified before ``older_than``.

    Files in hidden folders or with hidden names inside a table folder
    (a segment starting with ``_`` or ``.``, such as ``_temporary``) are
    skipped: they belong to writers still at work. Table ``ns.t`` lies under
    ``<root>/ns/t/``.
    """
    referenced = snapshot_files.select("file_path").distinct()
    table, inside = _locate(F.col("file_path"), root)
    candidates = listing.where(F.col("modified_at") < _ts(older_than)) \
        .join(_shuffled(referenced), "file_path", "left_anti") \
        .where(~inside.rlike(r"(^|/)[_.]"))
    cols = ["file_path", "file_size_bytes", "modified_at"]
    if with_table:
        return candidates.select(*cols, table.alias("table_name"))
    return candidates.select(*cols)


def compaction_plan(snapshots: DataFrame, snapshot_files: DataFrame,
                    target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Files of each table's current snapshot before and after compaction.

    Files below 0.75 or above 1.8 times the target are candidates. With at
    least five candidates, or any file above the upper bound, the candidates
    are rewritten as ``max(1, ceil(candidate bytes / target))`` files.
    """
    current = current_snapshots(snapshots).withColumnRenamed("current_snapshot_id", "snapshot_id")
    files = snapshot_files.select("snapshot_id", "file_path", "file_size_bytes") \
        .join(_shuffled(current), "snapshot_id") \
        .groupBy("table_name", "snapshot_id", "file_path") \
        .agg(F.max("file_size_bytes").alias("size"))
    small = F.col("size") < F.lit(SMALL_FRACTION * target_bytes)
    large = F.col("size") > F.lit(LARGE_FRACTION * target_bytes)
    per_table = files.groupBy("table_name", "snapshot_id").agg(
        F.count(F.lit(1)).alias("files_before"),
        F.try_sum("size").alias("bytes_before"),
        F.count_if(small | large).alias("candidate_files"),
        F.try_sum(F.when(small | large, F.col("size")).otherwise(0)).alias("candidate_bytes"),
        F.bool_or(large).alias("any_large"))
    rewrite = (F.col("candidate_files") >= MIN_CANDIDATES) | F.col("any_large")
    rewritten = F.greatest(F.lit(1), F.ceil(F.col("candidate_bytes") / F.lit(float(target_bytes))))
    after = F.when(rewrite, F.col("files_before") - F.col("candidate_files") + rewritten) \
        .otherwise(F.col("files_before")).cast("bigint")
    plan = per_table.select(
        "table_name", F.col("snapshot_id").alias("current_snapshot_id"), "files_before",
        "bytes_before", "candidate_files", after.alias("files_after"))
    # Tables whose current snapshot lists no files still get a row.
    empty = current.join(_shuffled(per_table.select("table_name")), "table_name", "left_anti").select(
        "table_name", F.col("snapshot_id").alias("current_snapshot_id"),
        F.lit(0).cast("bigint").alias("files_before"), F.lit(0).cast("bigint").alias("bytes_before"),
        F.lit(0).cast("bigint").alias("candidate_files"), F.lit(0).cast("bigint").alias("files_after"))
    return plan.unionByName(empty)


def table_maintenance(snapshots: DataFrame, snapshot_files: DataFrame, listing: DataFrame,
                      cutoff: dt.datetime | str, older_than: dt.datetime | str,
                      root: str,
                      target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """One row per table: snapshots and files expiry would remove, orphans in
    its folder, and file counts before and after compaction.

    All tables are audited together as set-based steps, so one table's
    volume cannot hold up the others. ``status`` is ``failed`` for a table
    whose sizes do not add up to a number, and ``ok`` for the rest, which keep
    their figures; nothing is deleted.
    """
    tables = snapshots.select("table_name").distinct()
    n_snap = expired_snapshots(snapshots, cutoff).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("expired_snapshots"))
    n_files = expired_files(snapshots, snapshot_files, cutoff).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("expired_files"))
    n_orphans = orphan_files(listing, snapshot_files, older_than, root, with_table=True) \
        .where(F.col("table_name").isNotNull()).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("orphan_files"))
    compaction = compaction_plan(snapshots, snapshot_files, target_bytes) \
        .select("table_name", "files_before", "files_after", "bytes_before")
    joined = tables.join(_shuffled(n_snap), "table_name", "left").join(_shuffled(n_files), "table_name", "left") \
        .join(_shuffled(n_orphans), "table_name", "left").join(_shuffled(compaction), "table_name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "table_name",
        F.coalesce("expired_snapshots", zero).alias("expired_snapshots"),
        F.coalesce("expired_files", zero).alias("expired_files"),
        F.coalesce("orphan_files", zero).alias("orphan_files"),
        F.coalesce("files_before", zero).alias("files_before"),
        F.coalesce("files_after", zero).alias("files_after"),
        F.when(F.col("files_before").isNotNull() & F.col("bytes_before").isNull(), "failed").otherwise("ok").alias("status"))


def compaction_file_count(input_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of output files for a compaction of ``input_bytes``."""
    return max(1, math.ceil(input_bytes / target_bytes))


def missing_files(snapshots: DataFrame, snapshot_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that snapshots reference but storage no longer holds.

    ``in_current`` tells that a table's current snapshot lists the file, so
    reading the table today fails. Listings of unknown snapshots are ignored.
    """
    current = current_snapshots(snapshots).select(F.col("current_snapshot_id").alias("snapshot_id"), F.lit(True).alias("current"))
    known = snapshots.select("snapshot_id", "table_name").join(_shuffled(current), "snapshot_id", "left")
    missing = snapshot_files.join(_shuffled(listing.select("file_path")), "file_path", "left_anti").join(_shuffled(known), "snapshot_id")
    return missing.groupBy("file_path").agg(
        F.min("table_name").alias("table_name"), F.count_distinct("snapshot_id").alias("snapshot_count"),
        F.coalesce(F.bool_or("current"), F.lit(False)).alias("in_current"), F.max("record_count").alias("record_count"))


def snapshot_changes(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Change log: the files and rows that each snapshot added to its parent's and removed from them.

    Every file row goes to its own snapshot and to the snapshots made from it,
    where equal paths meet in one aggregate. All four figures are null where
    the parent has expired. ``rows_kept`` tells for a ``replace`` whether it added as many rows as it removed.
    """
    known = snapshots.select(F.col("snapshot_id").alias("parent_snapshot_id"), F.lit(True).alias("known"))
    commits = snapshots.join(_shuffled(known), "parent_snapshot_id", "left")
    children = commits.where("known").select(F.col("snapshot_id").alias("child"), F.col("parent_snapshot_id").alias("snapshot_id"))
    own = files.select("snapshot_id", "file_path", F.col("record_count").alias("now"), F.lit(None).cast("bigint").alias("before"))
    old = files.join(_shuffled(children), "snapshot_id").select(F.col("child").alias("snapshot_id"), "file_path", F.lit(None).cast("bigint").alias("now"), F.col("record_count").alias("before"))
    per_file = own.unionByName(old).groupBy("snapshot_id", "file_path").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    added, removed = F.col("before").isNull(), F.col("now").isNull()
    names = ["added_files", "removed_files", "added_records", "removed_records"]
    changes = per_file.groupBy("snapshot_id").agg(*(x.alias(n) for n, x in zip(names, (
        F.count_if(added), F.count_if(removed), F.sum(F.when(added, F.col("now"))), F.sum(F.when(removed, F.col("before")))), strict=True)))
    comparable = F.col("parent_snapshot_id").isNull() | F.col("known").isNotNull()
    figures = commits.join(_shuffled(changes), "snapshot_id", "left").select(
        "snapshot_id", "table_name", "committed_at", "operation", *(F.when(comparable, F.coalesce(n, F.lit(0))).cast("bigint").alias(n) for n in names))
    return figures.withColumn("rows_kept", F.when(F.col("operation") == "replace", F.col("added_records") == F.col("removed_records")))
