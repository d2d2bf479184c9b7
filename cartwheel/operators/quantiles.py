"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import new_run_dir

#: Each pass cuts the range that holds a quantile into 2 to the power of this.
_BITS = 16


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: list[int]) -> DataFrame:
    """For each group the smallest value that at least so many percent of its values do not exceed.

    ``value`` is a ``BIGINT`` column, whose nulls are left out; ``rows`` is read once for every pass, so give a
    stored table. Returns the keys, ``timed`` (the values of the group), ``largest``, and a column ``p50``
    for 50 percent and so on; null keys form groups. Groups without values have no row.

    No group is sorted or gathered. A pass counts the values in equal parts of the range, combined
    in each task before the shuffle, and goes on with the part in which the quantile falls,
    until a part is one value: three passes for microseconds within eight years.
    """
    known = rows.where(F.col(value).isNotNull())
    groups = _stored(known.groupBy(*keys).agg(F.count(F.lit(1)).alias("timed"), F.min(value).alias("_low"), F.max(value).alias("largest")), "groups")
    width = groups.agg(F.max(F.col("largest") - F.col("_low"))).first()[0] or 0
    targets = groups.select(*keys, "_low", F.explode(F.array(*map(F.lit, percents))).alias("_percent"), "timed")
    targets = targets.select(*keys, "_percent", "_low", F.expr("(timed * _percent + 99) div 100").alias("_rank"))
    for shift in reversed(range(0, max(1, width.bit_length()), _BITS)):
        targets = _stored(_narrowed(known, targets, keys, value, shift), "quantiles")
    found = targets.groupBy(*keys).pivot("_percent", percents).agg(F.first("_low"))
    found = found.select(*keys, *(F.col(str(p)).alias(f"p{p}") for p in percents))
    return groups.drop("_low").alias("g").join(found.alias("f"), _same(keys)).select(*(f"g.{k}" for k in keys), "timed", "largest", *(f"p{p}" for p in percents))


def _same(keys: list[str]):
    return reduce(lambda a, b: a & b, (F.col(f"g.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys))


def _narrowed(rows: DataFrame, targets: DataFrame, keys: list[str], value: str, shift: int) -> DataFrame:
    """The part of each target's range, of 2 ** shift values, that holds the value of its rank."""
    part = F.shiftright(F.col(f"g.{value}") - F.col("_low"), shift)
    met = rows.alias("g").join(targets.alias("f"), _same(keys)).where(part.between(0, (1 << _BITS) - 1))
    counts = met.groupBy(*(F.col(f"f.{k}") for k in keys), "_percent", "_low", "_rank", part.alias("_part")).agg(F.count(F.lit(1)).alias("_count"))
    up_to = F.sum("_count").over(Window.partitionBy(*keys, "_percent").orderBy("_part"))
    inside = counts.withColumn("_up_to", up_to).where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_count") < F.col("_rank")))
    return inside.select(*keys, "_percent", (F.col("_low") + F.shiftleft("_part", shift)).alias("_low"), (F.col("_rank") - F.col("_up_to") + F.col("_count")).alias("_rank"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
