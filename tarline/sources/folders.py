"""Folder listings as DataFrames.

Spark's built-in file sources skip empty files and empty folders, but the jobs must report both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tarline import storage
from tarline.batches import iter_rows
from tarline.runtime import materialize, ship_package
from tarline.versions import VersionedFolder

_FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "size": pa.int64()}
)
_ENTRIES_SCHEMA = pa.schema({"entry_path": pa.string(), "is_dir": pa.bool_()})


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``path`` and ``size`` for top-level files in a folder's current version.

    Hidden files, such as temporary task output left by a lost executor, are excluded.
    """
    folder = VersionedFolder(folder).current()
    files = [
        {
            "file_name": entry.base_name,
            "path": storage.join(folder, entry.base_name),
            "size": entry.size,
        }
        for entry in storage.list_folder(folder)
        if entry.is_file and not entry.base_name.startswith(".")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files, _FILES_SCHEMA))


def locate_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Return the ``list_files`` columns for each given ``file_name``.

    Lookups run on the executors, so this scales to millions of files.
    """
    folder = VersionedFolder(folder).current()

    def add_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                storage.join(folder, name) for name in batch["file_name"].to_pylist()
            ]
            sizes = list(map(storage.file_size, paths))
            yield pa.record_batch(
                [batch["file_name"], paths, sizes], schema=_FILES_SCHEMA
            )

    ship_package(file_names.sparkSession)
    return materialize(
        file_names.select("file_name").mapInArrow(
            add_file_metadata, from_arrow_schema(_FILES_SCHEMA)
        )
    )


def _walk(root: str, prefix: str, depth: int) -> Iterator[dict]:
    for entry in storage.list_folder(storage.join(root, prefix)) if depth > 0 else ():
        yield {"entry_path": prefix + entry.base_name, "is_dir": not entry.is_file}
        if not entry.is_file:
            yield from _walk(root, f"{prefix}{entry.base_name}/", depth - 1)


def list_tree(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """List the relative ``entry_path`` and ``is_dir`` of entries up to ``depth`` levels deep.

    Subfolders are listed on the executors.
    """
    root = VersionedFolder(root).current()

    def list_descendants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in iter_rows(batches):
            for entries in batched(
                _walk(root, folder["entry_path"] + "/", depth - 1), 4096
            ):
                yield pa.RecordBatch.from_pylist(list(entries), _ENTRIES_SCHEMA)

    ship_package(spark)
    top_level = spark.createDataFrame(
        pa.Table.from_pylist(list(_walk(root, "", 1)), _ENTRIES_SCHEMA)
    )
    return top_level.union(
        top_level.where("is_dir").mapInArrow(list_descendants, top_level.schema)
    )
