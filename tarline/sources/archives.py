"""Validate and extract ZIP archives on the executors.

An archive is a row with a ``download_url`` and either its ``content`` or a ``path``. Members are
streamed, so their size is not limited by memory.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarline import storage
from tarline.batches import iter_rows
from tarline.operators.scale import first_per_group, repartition_if_small
from tarline.runtime import materialize, ship_package
from tarline.sources.member_paths import resolve_target_paths

# Text files and nested archives, which are not road data.
SKIPPED_EXTENSIONS = (".txt", ".zip")

# Exceptions that zipfile raises on corrupt, encrypted or unsupported content.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBERS_SCHEMA = pa.schema(
    {
        "download_url": pa.string(),
        "member": pa.string(),
        "status": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "relative_path": pa.string(),
    }
)


def is_corruption_error(error: Exception) -> bool:
    """Return whether file content caused the error. Storage errors must fail the task for a retry."""
    is_bzip2_error = type(error) is OSError and error.args == ("Invalid data stream",)
    return is_bzip2_error or isinstance(error, _ARCHIVE_ERRORS)


def has_content(row: dict) -> bool:
    """Return whether a row has inline content or references an existing file."""
    if row.get("path") is not None:
        return storage.file_size(row["path"]) is not None
    return row.get("content") is not None


def open_content(row: dict) -> BinaryIO:
    """Open a row's ``path`` or inline ``content`` as a binary stream."""
    if row.get("path") is not None:
        return storage.open_file(row["path"])
    return io.BytesIO(row.get("content") or b"")


def list_members(archive: zipfile.ZipFile) -> list[str]:
    """List an archive's distinct file names. Opening a duplicate name reads its last entry."""
    return [
        name for name in dict.fromkeys(archive.namelist()) if not name.endswith("/")
    ]


def _extract_member(
    archive: zipfile.ZipFile, member: str, temp_path: str, with_digest: bool
) -> dict:
    digest = hashlib.sha256()
    with archive.open(member) as source, storage.open_output(temp_path) as target:
        while chunk := source.read(storage.READ_BUFFER_BYTES):
            target.write(chunk)
            if with_digest:
                digest.update(chunk)
        return {
            "bytes": source.tell(),
            "sha256": digest.hexdigest() if with_digest else None,
        }


def _extract_archive(
    row: dict, skipped: tuple[str, ...], with_digest: bool
) -> list[dict]:
    """Extract non-skipped members to temporary files in one pass; commit only if all are intact."""
    if not has_content(row):
        return [{"status": "missing"}]
    with ExitStack() as stack:
        staged = {}
        try:
            archive = zipfile.ZipFile(stack.enter_context(open_content(row)))
            members = [
                name for name in list_members(archive) if not name.endswith(skipped)
            ]
            for member, path in resolve_target_paths(members).items():
                temp_path = stack.enter_context(storage.draft_beside(row["target"]))
                metadata = _extract_member(archive, member, temp_path, with_digest)
                staged[temp_path] = {
                    "member": member,
                    "status": "ok",
                    "relative_path": path,
                    **metadata,
                }
        except Exception as error:
            if not is_corruption_error(error):
                raise
            return [{"status": "bad_archive"}]
        for temp_path, entry in staged.items():
            storage.move(temp_path, storage.join(row["target"], entry["relative_path"]))
    return list(staged.values()) or [{"status": "no_members"}]


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Distribute archives across tasks. Tiny path-only rows would otherwise share one partition."""
    if "path" in archives.columns:
        return archives.repartition(
            archives.sparkSession.sparkContext.defaultParallelism
        )
    return repartition_if_small(archives)


def _archive_subfolder(folder: str) -> Column:
    """Build a safe, unique subfolder path from the hash of each download URL."""
    return F.concat(F.lit(storage.join(folder, "")), F.sha2("download_url", 256))


def unpack_apart(
    archives: DataFrame,
    folder: str,
    skipped: Sequence[str] = SKIPPED_EXTENSIONS,
    *,
    with_digests: bool = True,
) -> DataFrame:
    """Extract each archive into its own subfolder and return a listing of its members.

    The result has one ``ok`` row per extracted member, with its size, its SHA-256 and the
    ``relative_path`` that it was written to. An archive that yields no files has one row with the
    status ``missing``, ``bad_archive`` or ``no_members``. An archive's files are written only if
    all its non-skipped members are intact.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            entries = _extract_archive(row, tuple(skipped), with_digests)
            rows = [{"download_url": row["download_url"], **entry} for entry in entries]
            yield pa.RecordBatch.from_pylist(rows, _MEMBERS_SCHEMA)

    ship_package(archives.sparkSession)
    with_target = _repartition_archives(archives).withColumn(
        "target", _archive_subfolder(folder)
    )
    return materialize(
        with_target.mapInArrow(extract_partition, from_arrow_schema(_MEMBERS_SCHEMA))
    )


def _resolve_merged_paths(members: DataFrame) -> DataFrame:
    """Deduplicate members and assign a ``path``, suffixing files that collide with a folder."""
    rel_path = F.col("relative_path")
    deduped = first_per_group(
        members.where(rel_path.isNotNull()), ["relative_path"], ["download_url"]
    )
    parts = F.split(rel_path, "/")
    parents = F.transform(
        parts, lambda _, depth: F.array_join(F.slice(parts, 1, depth), "/")
    )
    folders = (
        members.where(rel_path.contains("/"))
        .select(F.explode(parents).alias("folder"))
        .distinct()
    )
    suffixed_path = F.concat(
        rel_path, F.lit("~"), F.left(F.sha2("download_url", 256), F.lit(8))
    )
    path = F.when(F.col("folder").isNull(), rel_path).otherwise(suffixed_path)
    return deduped.join(folders, rel_path == F.col("folder"), "left").withColumn(
        "path", path
    )


def unpack_together(
    archives: DataFrame, folder: str, skipped: Sequence[str] = SKIPPED_EXTENSIONS
) -> DataFrame:
    """Extract all archives into one folder and list their members as ``unpack_apart`` does.

    If archives share a member name, the member from the first URL in sort order is written.
    """

    def move_staged_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                target = storage.join(folder, row["path"])
                already_moved = storage.file_size(row["staged"]) is None
                # A previous attempt of this task may have already moved the file.
                if not already_moved or storage.file_size(target) is None:
                    storage.move(row["staged"], target)
            yield batch

    with storage.temporary_folder(folder) as staging:
        members = unpack_apart(archives, staging, skipped, with_digests=False)
        staged_path = F.concat_ws(
            "/", _archive_subfolder(staging), "relative_path"
        ).alias("staged")
        moves = _resolve_merged_paths(members).select(staged_path, "path")
        moves.mapInArrow(move_staged_files, moves.schema).count()
    return members
