"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.llm.arrays import SLICE_ITEMS, apply_in_slices
from tarline.runtime import prepare_workers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Assign a deterministic fold number from the CRC-32 of the key cast to string."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(values: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes with a doubling stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.nvl(F.get(acc, i - stride), F.lit(0))
        )

    def prefix_scan(initial: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, initial, scan_step)

    return let(values.cast("array<long>"), prefix_scan)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *inputs: Column,
    items: int = SLICE_ITEMS,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are sent to Python.

    Each call to ``func`` receives rows whose first input totals at most ``items`` bytes or list
    items, or a single oversized row.
    """
    prepare_workers(df.sparkSession)

    def compute(*columns: pa.Array) -> pa.Array:
        return apply_in_slices(func, *columns, items=items)

    temp_col = unique_column_name(df, "computed")
    result_df = df.withColumn(temp_col, F.arrow_udf(compute, schema)(*inputs))
    field_names = result_df.schema[temp_col].dataType.names
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
