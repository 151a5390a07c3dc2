"""A distributed scan of road files.

Spark selects the files, splits large ones into slices and distributes them across executors. Each
task decodes its slices to Arrow batches of bounded size and ends every slice with a summary row.
Spark then joins features to summaries to number the features across slices and drop all rows from
files that failed to decode.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarline import storage
from tarline.batches import iter_rows
from tarline.functions.geometry import LINE_TYPES, to_wkt
from tarline.functions.measures import is_finite
from tarline.operators.scale import prepare_lookup, repartition_if_small
from tarline.runtime import intermediate_path, materialize, ship_package
from tarline.sources.attributes import build_attribute_maps
from tarline.sources.decoding import (
    SLICE_COLUMNS,
    archived_files,
    extract_file,
    single_file,
    decode_slice,
)
from tarline.sources.road_file import BOOLEAN, INTEGER, REAL, TEXT, RoadFile

SLICE_BYTES = 32 * 2**20
BATCH_ROWS = 4096

# Approximate ratio of uncompressed to compressed size for zipped road data.
_ZIP_COMPRESSION_RATIO = 8
_COPY_COLUMNS = {"path": pa.string(), "size": pa.int64()}
_FLOAT_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# Failed casts throw internally, which is slow, so only cast strings that match these patterns.
_TYPE_CANDIDATE_PATTERNS = {
    "long": r"\A\P{Alnum}*+\d++\P{Alnum}*+\z",
    "boolean": r"(?i)\A\P{Alnum}*+(?:true|false|yes|no|[tfyn01])\P{Alnum}*+\z",
}


def attribute(name: str) -> Column:
    """Return a feature's attribute as a string, or null if the feature or its file lacks it."""
    return F.try_element_at("attributes", F.lit(name))


@dataclass(frozen=True)
class Scan:
    """Feature and summary rows of scanned files, each file identified by the ``keys`` columns."""

    rows: DataFrame
    keys: tuple[str, ...]
    is_stored: bool = False

    def stored(self) -> Scan:
        """Materialize the scan so that ``files`` and ``features`` share one decoding pass."""
        return self if self.is_stored else Scan(materialize(self.rows), self.keys, True)

    def errors(self) -> DataFrame:
        """Return the keys and ``error`` of each unreadable file."""
        return self.rows.select(*self.keys, "summary.error").where(
            F.col("error").isNotNull()
        )

    def transform(self, add_columns: Callable[[DataFrame], DataFrame]) -> Scan:
        """Return the scan with extra columns for use in the aggregates passed to ``files``."""
        return replace(self, rows=add_columns(self.rows))

    def files(self, *aggregates: Column) -> DataFrame:
        """Summarize each file in one pass: error, CRS, columns, counts and ``aggregates``."""
        slice_columns = F.when(
            F.col("summary").isNotNull(), F.struct("part", "summary.columns")
        )
        columns = F.flatten(F.sort_array(F.collect_list(slice_columns))["columns"])
        return self.rows.groupBy(*self.keys).agg(
            F.min("summary.error").alias("error"),
            F.min("summary.crs").alias("crs"),
            F.min("summary.crs_definition").alias("crs_definition"),
            F.array_distinct(columns).alias("columns"),
            F.count("position").alias("features"),
            F.count_if(~F.col("geometry_type").isin(*LINE_TYPES)).alias(
                "non_line_features"
            ),
            *aggregates,
        )

    def column_profile(self) -> DataFrame:
        """Return ``value_type``, ``filled`` (non-null count) and ``total`` per file and attribute.

        An attribute is integer, real or boolean if its file declares that type and all its values
        conform to it; otherwise it is text. Only numeric attributes have a total.
        """
        entries = F.explode(F.coalesce("summary.types", "attributes")).alias(
            "attribute", "entry"
        )
        is_feature = F.col("position").isNotNull()
        value = F.when(is_feature, F.col("entry"))
        declared_type = F.when(~is_feature, F.col("entry"))
        number = F.when(value.rlike(_FLOAT_PATTERN), value.cast("double"))

        def matches_type(allowed_types: list[str], is_valid: Column) -> Column:
            return F.bool_and(declared_type.isin(allowed_types)) & F.bool_and(
                ~is_feature | is_valid.eqNullSafe(True)
            )

        def can_cast_to(data_type: str) -> Column:
            return (
                F.when(value.rlike(_TYPE_CANDIDATE_PATTERNS[data_type]), value)
                .try_cast(data_type)
                .isNotNull()
            )

        value_type = (
            F.when(matches_type([INTEGER], can_cast_to("long")), INTEGER)
            .when(
                matches_type([INTEGER, REAL], is_finite(number))
                & F.bool_or(declared_type == REAL),
                REAL,
            )
            .when(matches_type([BOOLEAN], can_cast_to("boolean")), BOOLEAN)
            .otherwise(TEXT)
        )
        values = self.rows.select(*self.keys, "position", entries)
        return values.groupBy(*self.keys, "attribute").agg(
            value_type.alias("value_type"),
            F.count(value).alias("filled"),
            F.when(value_type.isin(INTEGER, REAL), F.sum(number)).alias("total"),
        )

    def headers(self) -> DataFrame:
        """Return ``files`` with a ``column_types`` map of non-text columns (null if none)."""
        non_text_by_file = (
            self.column_profile().where(F.col("value_type") != TEXT).groupBy(*self.keys)
        )
        type_map = F.map_from_entries(
            F.collect_list(F.struct("attribute", "value_type"))
        )
        return self.files().join(
            non_text_by_file.agg(type_map.alias("column_types")),
            list(self.keys),
            "left",
        )

    def features(self, **file_columns: Column) -> DataFrame:
        """Return features from readable files: ``position``, ``crs``, ``attributes``, ``geometry``.

        ``file_columns`` defines extra file-level columns derived from the keys.
        """
        rows = self.stored().rows
        record_count = F.col("summary.records")
        file_window = Window.partitionBy(*self.keys)
        slices = rows.where(F.col("summary").isNotNull()).select(
            *self.keys,
            "part",
            "summary.crs",
            (
                F.sum(record_count).over(file_window.orderBy("part")) - record_count
            ).alias("offset"),
            F.count("summary.error").over(file_window).alias("errors"),
        )
        valid_slices = prepare_lookup(
            slices.where(F.col("errors") == 0).withColumns(file_columns)
        )
        features = rows.where(F.col("position").isNotNull()).join(
            valid_slices, [*self.keys, "part"]
        )
        position = (F.col("offset") + F.col("position")).alias("position")
        return features.select(
            *self.keys, position, *file_columns, "crs", "attributes", "geometry"
        )


def scan_files(
    files: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    geometry: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> Scan:
    """Scan files given by ``file_name`` and either ``content``, or ``path`` and ``size``.

    A file may be the only member of a ZIP. ``columns`` and ``geometry`` limit what is decoded.
    """
    scanner = _Scanner(("file_name",), single_file, columns, geometry, slice_bytes)
    return scanner.scan(files, is_zip=F.lower("file_name").endswith(".zip"))


def scan_archives(
    archives: DataFrame,
    formats: Sequence[str],
    *,
    prefix: str = "",
    key: str = "download_url",
    columns: Sequence[str] | None = None,
    geometry: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> Scan:
    """Scan the top-level ZIP members that match one of ``formats`` and start with ``prefix``.

    Archives are supplied in the same way as files in ``scan_files``. Each member is identified by
    the archive's ``key`` column and by ``member``.
    """
    opener = partial(archived_files, prefix=prefix, formats=formats)
    scanner = _Scanner((key, "member"), opener, columns, geometry, slice_bytes)
    return scanner.scan(archives, is_zip=F.lit(True))


@dataclass(frozen=True)
class _Scanner:
    keys: tuple[str, ...]
    opener: Callable[[dict], Iterator[tuple[dict, RoadFile]]]
    columns: Sequence[str] | None
    geometry: bool
    slice_bytes: int

    def scan(self, files: DataFrame, is_zip: Column) -> Scan:
        """Decode small files directly and split large files across tasks.

        ZIPs, binary column values and remote GeoPackages are not splittable, so large ones are
        first extracted to plain files on shared storage.
        """
        ship_package(files.sparkSession)
        size_factor = F.when(is_zip, _ZIP_COMPRESSION_RATIO).otherwise(1).cast("long")
        if "path" not in files.columns:
            is_large = (F.length("content") * size_factor > self.slice_bytes).alias(
                "is_large"
            )
            return self._scan_cells(files.select(self.keys[0], "content", is_large))

        files = files.select(self.keys[0], "path", "size")
        uncompressed_size = F.col("size") * size_factor
        is_large = (uncompressed_size > self.slice_bytes).eqNullSafe(True)
        total_bytes, num_large_files = files.agg(
            F.sum(uncompressed_size), F.count_if(is_large)
        ).first()
        num_tasks = self._tasks(files, total_bytes)
        rows = self._decode(files.where(~is_large).repartition(num_tasks))
        if not num_large_files:
            return Scan(rows, self.keys)
        needs_extraction = is_zip | ~_is_splittable()
        unsplittable = files.where(is_large & needs_extraction).repartition(
            num_large_files
        )
        staging_dir = intermediate_path(files.sparkSession)
        copies = self._map(
            unsplittable, lambda _, file: [_copy(file, staging_dir)], _COPY_COLUMNS
        )
        splittable = files.where(is_large & ~needs_extraction)
        large_files = materialize(copies).unionByName(
            splittable, allowMissingColumns=True
        )
        return replace(self, opener=single_file)._add_in_slices(
            materialize(rows), large_files, num_tasks
        )

    def _scan_cells(self, files: DataFrame) -> Scan:
        """Read each ``content`` value once, decoding small files and staging large ones."""
        staging_dir = intermediate_path(files.sparkSession)
        empty_row = tuple(
            {} if name == "attributes" else None for name in SLICE_COLUMNS
        )

        def decode_or_copy(row: dict, file: RoadFile) -> Iterable[tuple]:
            if row["is_large"]:
                return [empty_row + _copy(file, staging_dir)]
            return (values + (None, None) for values in decode_slice(file))

        scanned = self._map(
            repartition_if_small(files), decode_or_copy, SLICE_COLUMNS | _COPY_COLUMNS
        )
        materialized = materialize(_with_wkt(scanned))
        is_copy = F.col("part").isNull()
        rows = materialized.where(~is_copy).drop(*_COPY_COLUMNS)
        copies = materialized.where(is_copy).select(*self.keys, *_COPY_COLUMNS)
        num_copies, total_bytes = copies.agg(F.count("*"), F.sum("size")).first()
        if not num_copies:
            return Scan(rows, self.keys, is_stored=True)
        num_tasks = self._tasks(files, total_bytes)
        return replace(self, opener=single_file)._add_in_slices(rows, copies, num_tasks)

    def _tasks(self, files: DataFrame, total_bytes: int | None) -> int:
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil((total_bytes or 0) / self.slice_bytes))

    def _add_in_slices(self, rows: DataFrame, files: DataFrame, num_tasks: int) -> Scan:
        """Decode ``files`` in slices into ``rows``; retry failures whole in case of a bad split."""
        num_slices = F.greatest(
            F.when(_is_splittable(), F.ceil(F.col("size") / self.slice_bytes)), F.lit(1)
        )
        part = F.explode(F.sequence(F.lit(0), num_slices - 1))
        slices = files.withColumns({"parts": num_slices, "part": part}).repartition(
            num_tasks
        )
        rows = materialize(self._decode(slices)).unionByName(rows)

        keys = list(self.keys)
        failures = rows.where(F.col("summary.error").isNotNull())
        retry_files = materialize(
            files.where(num_slices > 1).join(failures, keys, "left_semi")
        )
        if not retry_files.isEmpty():
            retried_rows = materialize(self._decode(retry_files.repartition(num_tasks)))
            rows = rows.join(retry_files, keys, "left_anti").unionByName(retried_rows)
        return Scan(rows, self.keys, is_stored=True)

    def _map(
        self, files: DataFrame, process_file: Callable, columns: dict
    ) -> DataFrame:
        """Apply ``process_file`` to each file, prefixing each ``columns`` tuple with its keys."""
        schema = pa.schema(dict.fromkeys(self.keys, pa.string()) | columns)

        def iter_keyed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for row, file in chain.from_iterable(map(self.opener, iter_rows(batches))):
                file.with_geometry, key = self.geometry, tuple(
                    row[name] for name in self.keys
                )
                yield from (key + values for values in process_file(row, file))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batched(iter_keyed_rows(batches), BATCH_ROWS):
                values = dict(zip(schema.names, map(list, zip(*batch))))
                if "attributes" in values:
                    values["attributes"] = build_attribute_maps(
                        values["attributes"], self.columns
                    )
                yield pa.record_batch(values, schema=schema)

        return files.mapInArrow(process_partition, from_arrow_schema(schema))

    def _decode(self, files: DataFrame) -> DataFrame:
        return _with_wkt(
            self._map(files, lambda _, file: decode_slice(file), SLICE_COLUMNS)
        )


def _is_splittable() -> Column:
    """Check whether a file can be sliced. SQLite needs a GeoPackage mounted for partial reads."""
    is_mounted = F.col("path").startswith("file:") | ~F.col("path").rlike(r"\A\w+:/")
    return is_mounted | ~F.lower("path").endswith(".gpkg")


def _copy(file: RoadFile, folder: str) -> tuple:
    path = extract_file(file, folder)
    return path, path and storage.file_size(path)


def _with_wkt(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "geometry", to_wkt(F.col("geometry_type"), F.col("lines"))
    ).drop("lines")
