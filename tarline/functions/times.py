"""Helpers for ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CATALOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?\z"


def parse_catalog_time(text: Column) -> Column:
    """Parse a ``Y-m-dTH:M:S`` timestamp with up to six fractional digits; null if invalid."""
    return F.when(text.rlike(_CATALOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitted if they are all zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    with_fraction = F.rpad(text, len("2000-01-01T00:00:00.000000"), "0")
    return F.when(text.contains("."), with_fraction).otherwise(text)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its calendar month."""
    return F.trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")
