"""Joins, rankings and lookups that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline import storage
from tarline.runtime import materialize

SMALL_INPUT_BYTES = 32 * 2**20
SMALL_INPUT_FILES = 64
MAX_LOOKUP_ROWS = 100_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 200_000
_HOT_KEY_SIGHTINGS = 20


def _is_small_input(df: DataFrame) -> bool:
    """Check whether ``df`` reads mounted files small enough to skip size and skew checks."""
    files = df.inputFiles()
    if not 0 < len(files) <= SMALL_INPUT_FILES:
        return False
    paths = [storage.mounted_path(unquote(file)) for file in files]
    sizes = [path and storage.file_size(path) for path in paths]
    return None not in sizes and sum(sizes) <= SMALL_INPUT_BYTES


def repartition_if_small(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores.

    Large inputs are not shuffled. Repartitioning co-locates rows with equal ``partition_columns``.
    """
    if _is_small_input(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
    return df


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Check whether ``df`` is within both ``max_rows`` and ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def pin(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Eagerly evaluate ``df`` for reuse, as either a broadcast or a materialized table.

    It is broadcast if it fits within ``max_rows`` and ``MAX_BROADCAST_BYTES``. Results from large
    inputs are materialized before the size check, so they are computed only once.
    """
    if not _is_small_input(df):
        df = materialize(df)
        if not fits_broadcast(df, max_rows):
            return df
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join with wide rows, and broadcast it if it fits."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df, MAX_BROADCAST_KEYS)
        else materialized_df
    )


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Prepare a small aggregate of a large table, such as its countries, for a lookup join.

    The planner estimates the aggregate to be as large as its source, and would shuffle the other
    side on a few skewed keys. Evaluating it first shows whether it can be broadcast.
    """
    return summary if _is_small_input(summary) else pin(summary)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys with potentially skewed data.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle, but an aggregate would reuse its existing partitioning. Coalescing to more partitions
    than exist is a no-op, except that Spark discards the partitioning and reshuffles this small side.
    """
    return aggregated_df.coalesce(2**30)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows with no match in ``keys`` ahead of a join, if that is possible without a shuffle.

    If the input is small or the keys are too large to broadcast, ``df`` is returned unchanged and
    filtering is left to the join.
    """
    if _is_small_input(df) or not fits_broadcast(keys, max_keys):
        return df
    return df.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")


def semi_join(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join ``df`` with the distinct ``keys``, broadcasting them only if they fit."""
    hinted_keys = F.broadcast(keys) if fits_broadcast(keys, max_keys) else keys
    return df.join(hinted_keys, keys.columns, "left_semi")


def find_hot_keys(
    df: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return keys estimated by sampling to have at least ``hot_rows`` rows.

    Return ``None`` if the input is small or no such keys are found.
    """
    if _is_small_input(df):
        return None
    sample_fraction = min(1.0, _HOT_KEY_SIGHTINGS / hot_rows)
    sample_counts = (
        df.select(keys).sample(sample_fraction, seed=0).dropna().groupBy(keys).count()
    )
    hot_keys = pin(
        sample_counts.filter(F.col("count") >= hot_rows * sample_fraction).select(keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    selective: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a left equi-join that handles skew on either side.

    AQE splits hot keys on the left, but cannot split the right side of a left outer join. A key
    that is hot on the right is guaranteed to have matches, so those keys use an inner join, which
    can be split on both sides. Hot keys are detected by sampling, which affects only the join that
    handles a key, never the result.

    Set ``selective`` when the left side may match only a small part of the right; see
    ``prefilter_by_keys``.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(right, keys, hot_rows)
    if selective:
        right = prefilter_by_keys(right, left.select(keys))
    return left_join_with_hot_keys(left, right, keys, hot_keys)


def left_join_with_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Perform ``skew_left_join`` using precomputed ``hot_keys`` for the right side."""
    if hot_keys is None:
        return left.join(right, keys, "left")
    non_skewed_df = left.join(hot_keys, keys, "left_anti").join(
        right.join(hot_keys, keys, "left_anti"), keys, "left"
    )
    skewed_df = left.join(hot_keys, keys, "left_semi").join(
        right.join(hot_keys, keys, "left_semi"), keys
    )
    return non_skewed_df.unionByName(skewed_df)


def explode_non_null(value: Column) -> Column:
    """Evaluate an expensive expression once and drop the rows where it is null.

    With a filter, predicate pushdown would duplicate the expression and move it towards the scan,
    where it could even run on rows that an aggregation was meant to reduce first.
    """
    return F.explode(F.array_compact(F.array(value)))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based row number in ``place``.

    Spark limits each input partition to ``count`` rows per group before the shuffle, for
    counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(df, group, order, 1).drop("place")


def number_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``place``, without shuffling a group into one task.

    Rows are numbered within each partition, then offset by the group's row count in preceding
    partitions. Without ``order``, the existing partitioning is used. Group keys must not be null.
    """
    partitioned_df = df.repartitionByRange(*group, *order) if order else df
    id_columns = {
        "_run": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(
        partitioned_df.sortWithinPartitions(*group, *order).withColumns(id_columns)
    )
    partition_stats = materialized_df.groupBy(*group, "_run").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*group).orderBy("_run"))
    offsets = partition_stats.select(
        *group, "_run", (cumulative_rows - F.col("last")).alias("_offset")
    )
    joined_df = materialized_df.join(prepare_lookup(offsets), [*group, "_run"])
    row_number = F.col("_serial") + F.col("_offset")
    return joined_df.withColumn("place", row_number).drop(*id_columns, "_offset")


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row by its ``count_column`` value, chunking large counts across tasks."""
    count = F.col(count_column)
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk)))
    chunks = df.filter(count > 0).withColumn("_start", chunk_starts)
    repartitioned_chunks = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    chunk_size = F.least(count - F.col("_start"), F.lit(chunk)).cast("int")
    repeated_df = repartitioned_chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    )
    return repeated_df.drop(count_column, "_start", "_copy")
