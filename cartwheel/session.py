"""Session settings shared by every job, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: event times are UTC everywhere, adaptive
# execution re-plans shuffles at run time (partition coalescing and skew-join
# splitting), Arrow is used whenever rows cross to Python, and stream state
# (the Silver stream remembers every event id) lives in RocksDB, which spills
# to local disk and checkpoints incrementally instead of holding it all on
# the JVM heap. Batches of rows for Python are limited in bytes too: Spark's
# own limits let each task hold 64 MB of long texts several times over, as
# buffers that are no part of the heap and in its Python worker.
BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SESSION_DEFAULTS = {
    **BATCH_BYTES,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied.

    ``master`` and ``shuffle_partitions`` are left to the cluster unless given;
    tests pass ``local[8]`` and a small partition count.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable defaults to a session made elsewhere.

    Listing a table with many partition folders (the feed has one per
    micro-batch) runs as a Spark job; it gets a few tasks per core rather
    than one task per folder.
    """
    listing = str(max(32, 4 * spark.sparkContext.defaultParallelism))
    for key, value in {**SESSION_DEFAULTS,
                       "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing}.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of a running session cannot change; keep its value.
            pass
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets its own folder here; a cluster
    session without one is an error, since a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="cartwheel-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
