"""Logging for inputs that a job skipped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tarline.runtime import new_temp_path

LOGGER = logging.getLogger("tarline")
MAX_LOGGED_ROWS = 5


def warn_about_rows(df: DataFrame, message: str) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows as a warning.

    If there are more, write all rows to Parquet and also log the row count and path.
    """
    log_entries = [
        " ".join(map(str, row))
        for row in df.orderBy(df.columns).take(MAX_LOGGED_ROWS + 1)
    ]
    if len(log_entries) > MAX_LOGGED_ROWS:
        spark = df.sparkSession
        df.hint("rebalance").write.parquet(path := new_temp_path(spark, "report"))
        row_count = spark.read.schema(df.schema).parquet(path).count()
        log_entries[-1] = f"all {row_count} are listed in {path}"
    if log_entries:
        LOGGER.warning("%s: %s", message, "; ".join(log_entries))
