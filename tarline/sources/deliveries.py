"""Read a folder of delivered prediction files into a single DataFrame."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline import schemas, storage
from tarline.runtime import ship_package


def _add_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_file_schema(path: str) -> str:
        with storage.open_file(path) as stream:
            return str(
                [(field.name, str(field.type)) for field in pq.read_schema(stream)]
            )

    for batch in batches:
        file_schemas = pa.array(
            map(read_file_schema, batch["path"].to_pylist()), pa.string()
        )
        yield batch.append_column("layout", file_schemas)


def _read_same_schema_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    file_schema = spark.read.parquet(escaped_paths[0]).schema
    file_columns = {name.lower() for name in file_schema.names}
    if missing := [
        name for name in schemas.PREDICTION_FILE.names if name not in file_columns
    ]:
        raise schemas.SchemaError(f"{paths[0]} lacks the columns {', '.join(missing)}.")
    return (
        spark.read.schema(file_schema)
        .parquet(*escaped_paths)
        .select(
            *[
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in schemas.PREDICTION_FILE
            ],
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
        )
    )


def read_prediction_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read Parquet files into the declared schema, adding each file's name and modification time.

    Suppliers use different numeric widths and store ``country_iso_a3`` as a string or an array.
    Footers are read on the executors, then files that share a schema are scanned together and cast.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    file_schemas = files.select("path").mapInArrow(
        _add_file_schemas, "path string, layout string"
    )
    groups = (
        file_schemas.groupBy("layout")
        .agg(F.sort_array(F.collect_list("path")))
        .collect()
    )
    if not groups:
        return spark.createDataFrame([], schemas.PREDICTIONS)
    return reduce(
        DataFrame.union,
        [_read_same_schema_files(spark, paths) for _, paths in sorted(groups)],
    )
