"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarline.runtime import new_temp_path

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they land in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_name``, ``path`` and ``size`` of non-empty files that land in a folder.

    An empty file triggers a micro-batch but produces no row; see ``jobs.track_published_folder``.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        "path",
        F.col("length").alias("size"),
    )


def replay(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as several micro-batches to backfill a streaming job.

    A table with enough files is streamed in place; otherwise a repartitioned copy is streamed.
    """
    table = spark.read.schema(schema).parquet(path)
    num_files = len(table.inputFiles())
    if num_files < max(num_batches, 2):
        path = new_temp_path(spark, "replay")
        num_files = max(num_batches, spark.sparkContext.defaultParallelism)
        table.repartition(num_files).write.parquet(path)
    return read_parquet_stream(spark, path, schema, math.ceil(num_files / num_batches))
