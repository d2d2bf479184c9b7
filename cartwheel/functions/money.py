"""Exact money aggregates.

Prices are doubles holding whole cents. Summing doubles directly gives
order-dependent noise (a partial sum per task, merged in arrival order), so
every revenue figure is summed as an integer number of cents -- exact, and a
plain ``bigint`` add inside generated code -- and converted to a double once.
A group with a NaN price reports NaN, as IEEE arithmetic would; infinities,
and prices or sums beyond what a bigint of cents holds, likewise fall back to
the double sum, so no price that a client sends can end a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry at most this many decimal places.
MONEY_SCALE = 2
# Beyond this a double no longer holds every cent.
LARGEST_PRICE = 1e13
# So large that a decimal of 38 digits still holds the cents of a billion such amounts.
LARGEST_DECIMAL = 1e26


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_countable(price: Column | str) -> Column:
    """False for NaN, infinities and prices too large for exact cents."""
    return F.abs(_col(price)) < F.lit(LARGEST_PRICE)


def to_units(price: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Price -> integer count of the smallest money unit; null if it cannot be counted."""
    p = _col(price)
    return F.when(is_countable(p), F.round(p * F.lit(10 ** scale)).cast("bigint"))


def has_non_finite(price: Column | str) -> Column:
    """Aggregate: true when any non-null price of the group is NaN, infinite or too large to count."""
    p = _col(price)
    return F.max(F.when(p.isNotNull(), ~is_countable(p)))


def exact_sum(price: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Aggregate: exact sum of prices, rounded once to a double.

    NaN (or an infinity) anywhere in the group gives the IEEE double sum, so a
    NaN price makes the group NaN. A group without prices gives null.
    """
    p = _col(price)
    cents = F.try_sum(to_units(p, scale)).cast("double") / F.lit(float(10 ** scale))
    return F.when(F.coalesce(has_non_finite(p), F.lit(False)), F.sum(p)).otherwise(F.coalesce(cents, F.sum(p)))


def money_parts(price: Column | str, scale: int = MONEY_SCALE, prefix: str = "") -> list[Column]:
    """Aggregates that two-level plans merge into an exact sum later.

    Whole units, the double sum and a non-finite flag; :func:`merge_money`
    turns a group of such rows into the same value :func:`exact_sum` gives.
    """
    p = _col(price)
    return [F.try_sum(to_units(p, scale)).alias(f"{prefix}units"), F.sum(p).alias(f"{prefix}double_sum"),
            F.coalesce(has_non_finite(p), F.lit(False)).alias(f"{prefix}non_finite")]


def merge_money(scale: int = MONEY_SCALE, prefix: str = "") -> Column:
    """Aggregate over rows of :func:`money_parts`: the exact sum as a double."""
    exact = F.try_sum(f"{prefix}units").cast("double") / F.lit(float(10 ** scale))
    return F.when(F.bool_or(f"{prefix}non_finite"), F.sum(f"{prefix}double_sum")).otherwise(F.coalesce(exact, F.sum(f"{prefix}double_sum")))


def takings_parts(price: Column | str) -> list[Column]:
    """Aggregates of all amounts but NaN, whatever their size, for :func:`merge_takings`.

    ``cents`` holds them as a decimal number, so the sum doesn't depend on the
    order or grouping of the rows. Amounts that no such number holds, infinities
    among them, add up in ``beyond``.
    """
    p = _col(price)
    held = F.abs(p) < F.lit(LARGEST_DECIMAL)
    return [F.sum(F.when(held, F.round(p * F.lit(100)).cast("decimal(38,0)"))).alias("cents"),
            F.sum(F.when(~held & ~F.isnan(p), p)).alias("beyond")]


def merge_takings() -> Column:
    """Aggregate over rows of :func:`takings_parts`: their total, 0.0 if there is none."""
    return as_takings(F.sum("cents"), F.sum("beyond"))


def as_takings(cents: Column, beyond: Column) -> Column:
    """The two parts of a sum as one double."""
    return F.coalesce(cents, F.lit(0)).cast("double") / F.lit(100.0) + F.coalesce(beyond, F.lit(0.0))
