"""Small files and folders on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _located(spark, path)
    return bool(fs.exists(at))


def new_local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a ``file:`` location where nothing exists yet, else None."""
    fs, at = _located(spark, path)
    return str(fs.makeQualified(at).toUri().getPath()) if fs.getScheme() == "file" and not fs.exists(at) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, at = _located(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, at = _located(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, replacing an old one."""
    fs, at = _located(spark, path)
    out = fs.create(at, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a short file, or None if there is none."""
    fs, at = _located(spark, path)
    if not fs.exists(at):
        return None
    data = fs.open(at)
    try:
        return bytes(data.readAllBytes()).decode()
    finally:
        data.close()
