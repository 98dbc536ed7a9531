"""Numeric expressions that safely handle nulls, NaN and empty groups."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlake.functions.columns import ColumnOrName, column, null


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. The feeds use NaN for missing readings, but Spark sorts it above every number."""
    return F.nanvl(column(value), null("float"))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(column(value)) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to an inclusive range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamp_min(value: Column, low: float) -> Column:
    """Clamp ``value`` to a minimum of ``low``, preserving nulls."""
    return F.when(value < low, low).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def scaled_ratio(scale: int, numerator: Column, denominator: Column) -> Column:
    """Return ``scale * numerator / denominator`` rounded half up to an integer, or null if ``denominator`` is 0.

    Uses integer arithmetic, so exact halves always round up.
    """
    return F.when(
        denominator > 0,
        integer_divide(numerator * (2 * scale) + denominator, denominator * 2),
    )


def has_distinct_values(value: ColumnOrName) -> Column:
    """Aggregate: return whether a group contains at least two distinct values.

    Compares min and max, because merging partial variances can give a constant column a tiny nonzero variance.
    """
    return F.min(value) < F.max(value)


def scale_of(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation, or 1 if it is zero or undefined."""
    stddev = F.stddev_samp(value)
    return F.when(has_distinct_values(value) & (stddev > 0), stddev).otherwise(1.0)
