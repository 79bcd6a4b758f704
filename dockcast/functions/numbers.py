"""Numeric column expressions that treat NaN and infinities as missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, rint, stddev_pop, try_divide, when


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def non_finite_to_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(col_name, lit(None))


def deviation(value: Column | str) -> Column:
    """Aggregate to the population standard deviation, returning exactly 0 for constant values."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def percent_change(old: Column, new: Column) -> Column:
    """Return the absolute percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return try_divide(100 * F.abs(new - old), F.abs(old))


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer with ties to even, normalizing negative zero to zero."""
    return rint(value) + 0.0
