"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.session import new_run_dir

#: A side is broadcast only when its measured rows fit this many bytes.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the step at hand.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for a broadcast join if its rows, counted now, are few enough.

    A larger one is returned as it is, for Spark to shuffle.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def mark_copies(rows: DataFrame) -> DataFrame:
    """Tell by a column `copied` which rows (id, text) have the whole text of a row with a smaller id.

    Texts are equal if both of their 64-bit hashes are. Only texts that several ids have are looked up, which are few
    even where most rows are copies. Rows without an id or text are no copies.
    """
    hashed = rows.withColumns({"_h0": F.xxhash64("text"), "_h1": F.xxhash64(F.lit(1), "text")})
    shared = (hashed.where("id is not null and text is not null").groupBy("_h0", "_h1").agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
              .where("_first < _last").drop("_last"))
    marked = hashed.join(broadcast_if_small(stored(shared, "shared-texts"), 32), ["_h0", "_h1"], "left")
    return marked.select(*rows.columns, F.coalesce(F.col("id") > F.col("_first"), F.lit(False)).alias("copied"))


def schema_of(fields: list[StructField], more: str) -> StructType:
    """A schema of these fields and others written as DDL."""
    return StructType([*fields, *StructType.fromDDL(more)])


_made: dict[str, tuple[Broadcast, Any]] = {}


def once_per_worker(name: str, source: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What `make` builds of a broadcast value, kept for the later tasks of the same Python worker."""
    if name not in _made or _made[name][0] is not source:
        _made[name] = (source, make(source.value))
    return _made[name][1]
