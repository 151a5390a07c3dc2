"""Numeric helpers and aggregations. Null and NaN are both treated as missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite; null for null input. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def km(metres: Column | str, where: Column | None = None) -> Column:
    """Sum metres as kilometres, optionally filtered by ``where``; 0 if there are no values."""
    cleaned = nan_to_null(metres)
    filtered = cleaned if where is None else F.when(where, cleaned)
    return F.coalesce(F.sum(filtered), F.lit(0.0)) / 1000


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum an integer column, optionally filtered by ``where``; 0 if there are no values."""
    value = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
