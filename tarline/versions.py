"""Versioned outputs that are replaced atomically, without deleting any data.

Each write goes to a new subfolder of ``_editions``, and a small pointer file lists the active
subfolders. A failed job leaves the previous output readable, and a rerun exposes no data from the
previous run. Each output supports a single writer at a time.

Readers that are unaware of the pointer ignore ``_editions``, so they never mix two runs. On
filesystems with symlinks, they can read a single-version output through ``current``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarline import storage
from tarline.functions.names import quoted
from tarline.operators.scale import prepare_for_skew_join

POINTER = "_current.json"
EDITIONS = "_editions"
LINK = "current"
MAX_UPSERTS = 16

# Subfolders use Hive-style partition names, so one scan can read and distinguish all versions.
_EDITION = "edition"


class VersionedFolder:
    """A folder whose contents are the version subfolders listed in its pointer file."""

    def __init__(self, path: str) -> None:
        self.path = str(path)

    def state(self) -> dict[str, Any]:
        """Read the pointer file, or return a state with no versions if it does not exist."""
        pointer_path = storage.join(self.path, POINTER)
        if storage.file_size(pointer_path) is None:
            return {"commits": 0, "versions": []}
        return storage.read_json(pointer_path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.state()["versions"])

    def new_version(self) -> str:
        """Generate a unique subfolder name, numbered after all committed versions."""
        return f"{_EDITION}={self.state()['commits'] + 1:09d}-{uuid.uuid4().hex[:12]}"

    def folder(self, version: str) -> str:
        """Return the path of a version."""
        return storage.join(self.path, EDITIONS, version)

    def commit(self, versions: Sequence[str], **metadata: Any) -> None:
        """Commit ``versions`` as the folder's active versions."""
        state = {
            **metadata,
            "commits": self.state()["commits"] + 1,
            "versions": list(versions),
        }
        storage.write_json(storage.join(self.path, POINTER), state)
        # With multiple versions, no subfolder holds all the data, so link to the pointer file.
        link_target = f"{EDITIONS}/{versions[0]}" if len(versions) == 1 else POINTER
        storage.create_symlink(storage.join(self.path, LINK), link_target)

    def current(self) -> str:
        """Return the path of the latest version, or the folder itself if it is unversioned."""
        versions = self.state()["versions"]
        return self.folder(versions[-1]) if versions else self.path

    def unused_versions(self) -> list[str]:
        """List paths of superseded and uncommitted versions, for a retention policy to expire."""
        entries = storage.list_folder(
            storage.join(self.path, EDITIONS), missing_ok=True
        )
        unused = {entry.base_name for entry in entries} - set(self.state()["versions"])
        return sorted(
            self.folder(name) for name in unused if name.startswith(f"{_EDITION}=")
        )

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the path of a new version that replaces the contents if the block succeeds."""
        version = self.new_version()
        storage.make_folder(self.folder(version))
        yield self.folder(version)
        self.commit([version])


class Table(VersionedFolder):
    """An optionally partitioned Parquet table in a versioned folder.

    Each write can include ``notes``, metadata that is committed atomically with the rows. Jobs use
    it to track progress, such as the last micro-batch ID or the completed countries.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(path)
        self.spark = spark
        self.partition_by = list(partition_by)

    def notes(self) -> dict[str, Any]:
        """Return the notes committed with the last write."""
        return self.state().get("notes", {})

    def stage(self, rows: DataFrame) -> str:
        """Write rows as a new, uncommitted version and return its name."""
        version = self.new_version()
        if self.partition_by:
            # Rebalancing co-locates each partition's rows while still splitting large partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.parquet(self.folder(version), partitionBy=self.partition_by)
        return version

    def replace(
        self, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        self.commit(
            [self.stage(rows)], schema=rows.schema.jsonValue(), notes=notes or {}
        )
        return self.read()

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows to the table."""
        self._add(self.stage(rows), rows, notes)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same non-null key.

        Only the new rows are written (merge-on-read). After more than ``MAX_UPSERTS`` upserts, the
        table is compacted to keep reads cheap.
        """
        version = self.stage(rows)
        upserts = [*self.state().get("upserts", []), version]
        self._add(version, rows, notes, key=list(key), upserts=upserts)
        if len(upserts) > MAX_UPSERTS:
            self.replace(self.read(), notes)

    def _add(
        self,
        version: str,
        rows: DataFrame,
        notes: Mapping[str, Any] | None,
        **metadata: Any,
    ) -> None:
        state = {
            "schema": rows.schema.jsonValue(),
            **self.state(),
            **metadata,
            "notes": notes or {},
        }
        self.commit([*state.pop("versions"), version], **state)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self.state()
        versions = state["versions"]
        if not versions:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        schema = StructType.fromJson(state["schema"])
        read_schema = StructType([*schema, StructField(_EDITION, StringType())])

        def read_versions(names: Sequence[str]) -> DataFrame:
            base_path = storage.join(self.path, EDITIONS)
            reader = self.spark.read.schema(read_schema).option("basePath", base_path)
            return reader.parquet(*map(self.folder, names))

        rows = read_versions(versions)
        if upserts := [
            name for name in state.get("upserts", []) if name != versions[0]
        ]:
            version_number = F.substring_index(_EDITION, "-", 1).cast("int")
            latest_per_key = (
                read_versions(upserts)
                .groupBy(state["key"])
                .agg(F.max(version_number).alias("_newest"))
            )
            is_current = F.col("_newest").isNull() | (
                version_number >= F.col("_newest")
            )
            rows = rows.join(
                prepare_for_skew_join(latest_per_key), state["key"], "left"
            ).filter(is_current)
        return rows.select(*map(quoted, schema.names))
