"""Finding and reading the lake's tables.

A table is named either in the session catalog (``db.table``) or by a storage
path. Jobs take a *lake folder* holding one Parquet dataset per table
(``<lake>/<table>.parquet`` or ``<lake>/<table>/``), so the same code runs
on a laptop folder and on object storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import configure
from cartwheel.sources.files import path_exists


def table_path(lake_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Storage path of table ``name`` in a lake folder."""
    base = lake_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if spark is None or path_exists(spark, single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a lake folder.

    The session gets the library's defaults first (UTC above all), since every
    time bucket and cutoff of the jobs is defined in UTC.
    """
    configure(spark)
    return spark.read.parquet(table_path(lake_dir, name, spark))


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when ``name`` is a catalog table or an existing storage path."""
    if "/" in name or ":" in name:
        return path_exists(spark, name)
    try:
        return bool(spark.catalog.tableExists(name))
    except Exception:
        return False


def read_first_existing(spark: SparkSession, names: list[str]) -> tuple[str, DataFrame]:
    """Read the first of ``names`` that exists (catalog name or path).

    Used where a table may still live under an older name.
    """
    for name in names:
        if table_exists(spark, name):
            if "/" in name or ":" in name:
                return name, spark.read.parquet(name)
            return name, spark.table(name)
    raise LookupError(f"none of the tables exist: {', '.join(names)}")


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files (not hidden ``_``/``.`` files) under a path."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return 0
    files = fs.listFiles(root, True)
    count = 0
    while files.hasNext():
        status = files.next()
        parts = str(status.getPath().toUri().getPath()).removeprefix(
            str(root.toUri().getPath())).split("/")
        if not any(part.startswith(("_", ".")) for part in parts if part):
            count += 1
    return count


def is_path(target: str) -> bool:
    """True for a storage path, false for a catalog table name."""
    return "/" in target or ":" in target


def create_namespace(spark: SparkSession, table: str) -> None:
    """Create the namespace of a catalog table if it is missing."""
    if "." in table:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.rsplit('.', 1)[0]}")


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Replace a table as a whole with the rows of ``df``.

    ``target`` is a storage path (Parquet, overwritten) or a catalog name
    ``[catalog.]namespace.table``; the namespace is created when missing, and
    catalogs that support it replace the table in one commit
    (``CREATE OR REPLACE``). Other catalogs get an overwrite. A whole-table
    replacement also replaces every partition folder (static overwrite).
    """
    cols = partition_by or []
    if is_path(target):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*cols) if cols else writer).parquet(target)
        return
    spark = df.sparkSession
    create_namespace(spark, target)
    try:
        v2 = df.writeTo(target)
        (v2.partitionedBy(*[F.col(c) for c in cols]) if cols else v2).createOrReplace()
    except (AnalysisException, UnsupportedOperationException):  # refused before anything is written
        writer = df.write.mode("overwrite")  # drops the table; an option given here would stay with the new one
        (writer.partitionBy(*cols) if cols else writer).saveAsTable(target)


def read_any(spark: SparkSession, target: str) -> DataFrame:
    """Read a table given as a storage path or a catalog name."""
    return spark.read.parquet(target) if is_path(target) else spark.table(target)


def storage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Files under a storage folder: ``file_path``, ``file_size_bytes``, ``modified_at``.

    The listing is a Spark job (``binaryFile`` with only path, length and
    modification time selected, so no file content is read); it has the
    shape of the lake's file inventory and feeds the orphan audit. Spark's
    listing leaves out hidden files and folders (names starting with ``_`` or
    ``.``), which the orphan audit skips anyway, and its file scan leaves out
    zero-byte files. For a complete audit of a large lake, feed the audit the
    storage service's own inventory instead.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root) \
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_size_bytes"),
                F.col("modificationTime").alias("modified_at"))
