"""Write human-readable per-country reports as single, sorted files with fixed names.

Spark formats and sorts the lines, and an executor streams them into each file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline import storage
from tarline.batches import group_batches_by_key
from tarline.functions.names import lookup_in_mapping
from tarline.functions.times import iso_time
from tarline.runtime import ship_package


def _write_text_files(
    lines: DataFrame,
    paths: Sequence[str],
    header: str,
    separator: str = "",
    footer: str = "",
) -> None:
    """Write each ``line`` to its ``path``, sorted by ``order``. Create all ``paths``, even if empty."""

    def write_file(path: str, chunks: Iterable[list[str]]) -> None:
        with storage.create_file(path) as stream:
            stream.write(header.encode())
            for index, chunk in enumerate(chunks):
                stream.write(
                    ((separator if index else "") + separator.join(chunk)).encode()
                )
            stream.write(footer.encode())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, group in group_batches_by_key(batches, "path"):
            write_file(path, (batch["line"].to_pylist() for batch in group))
            yield pa.record_batch({"path": [path]})

    ship_package(lines.sparkSession)
    sorted_lines = (
        lines.repartition("path")
        .sortWithinPartitions("path", "order")
        .select("path", "line")
    )
    written = {
        row.path
        for row in sorted_lines.mapInArrow(write_partition, "path string").collect()
    }
    for path in set(paths) - written:
        write_file(path, [])


def _format_csv_field(name: str) -> Column:
    """Format a field with RFC 4180 quoting. Spark's ``to_csv`` fails on a row of a single null."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted_text = F.format_string('"%s"', F.replace(text, F.lit('"'), F.lit('""')))
    return F.when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)


def _format_csv_line(columns: Sequence[str]) -> Column:
    # Readers skip blank lines, so quote a row that consists of a single empty field.
    line = F.concat_ws(",", *map(_format_csv_field, columns))
    return F.concat(F.when(line == "", '""').otherwise(line), F.lit("\n")).alias("line")


def write_csv(report: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header, sorted by its first column."""
    sort_key = F.col(report.columns[0]).alias("order")
    lines = report.select(
        F.lit(path).alias("path"), sort_key, _format_csv_line(report.columns)
    )
    _write_text_files(lines, [path], ",".join(report.columns) + "\n")


def write_lists(
    lists: DataFrame, column: str, folder: str, file_names: Mapping[str, str]
) -> None:
    """Write ``column`` as one sorted CSV file per ``list_name``, even for an empty list."""
    paths = {
        name: storage.join(folder, file_name) for name, file_name in file_names.items()
    }
    path = lookup_in_mapping(F.col("list_name"), paths)
    lines = lists.select(
        path.alias("path"), F.col(column).alias("order"), _format_csv_line([column])
    )
    _write_text_files(lines, list(paths.values()), column + "\n")


def write_manifest(latest_resources: DataFrame, path: str) -> None:
    """Write a JSON object that maps each country to its selected resource."""
    resource = F.struct(
        F.col("download_url").alias("url"),
        iso_time(F.col("created")).alias("timestamp"),
        F.col("dataset_index").alias("dataset"),
        F.col("resource_index").alias("resources"),
        "name",
    )
    entry = F.regexp_replace(
        F.to_json(F.create_map("country", resource)), r"\A\{|\}\z", ""
    )
    lines = latest_resources.select(
        F.lit(path).alias("path"), F.col("country").alias("order"), entry.alias("line")
    )
    _write_text_files(lines, [path], "{\n", ",\n", "\n}\n")
