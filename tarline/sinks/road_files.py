"""Publish roads as GeoJSON and GeoPackage files per country.

Each partition encodes its roads in parallel into fragments of a few thousand features. Only the
fragments are shuffled, and the task that writes a file just concatenates them, holding a few
megabytes in memory at a time. Spark serializes the JSON and parses the geometry; Python only adds
the file structure.
"""

from __future__ import annotations

import math
import shutil
import time
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tarline import storage
from tarline.batches import iter_rows, group_batches_by_key
from tarline.functions import geometry
from tarline.functions.measures import nan_to_null, total
from tarline.functions.names import DEFAULT_NAMING, NamingConvention, quoted
from tarline.functions.times import iso_time
from tarline.operators.scale import number_rows, pin, repartition_if_small
from tarline.reporting import warn_about_rows
from tarline.runtime import intermediate_path, materialize, prepare_workers
from tarline.sinks import geojson, geopackage
from tarline.sources.road_file import BOOLEAN, INTEGER, REAL, TEXT
from tarline.versions import VersionedFolder

FORMATS = ("geojson", "gpkg")
ROWS_PER_TASK = 100_000
# Splitting a file this small across tasks would only produce more fragments.
SMALL_FILE_ROWS = 10_000

_SPARK_TYPES = {INTEGER: "long", REAL: "double", BOOLEAN: "boolean", TEXT: "string"}
_FILE = {"file_name": pa.string(), "country": pa.string(), "piece": pa.int32()}
_COUNTS = {"features": pa.int64(), "rejected_geometries": pa.int64()}
_OF_PIECE = {"country", "piece", "crs", "stem", "is_road", "is_defined"}
_WRITTEN = pa.schema(_FILE | _COUNTS)
_FRAGMENTS = pa.schema(_FILE | _COUNTS | {"crs": pa.string(), "content": pa.binary()})


@dataclass(frozen=True)
class FileLayout:
    """Output files per country: one per format, unless ``rows_per_file`` splits them into parts."""

    formats: tuple[str, ...] = FORMATS
    zipped: bool = False
    rows_per_file: int | None = None
    naming: NamingConvention = DEFAULT_NAMING

    def __post_init__(self) -> None:
        if not self.formats or not set(self.formats) <= set(FORMATS):
            raise ValueError(f"formats must be among {FORMATS}")
        if self.rows_per_file is not None and self.rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1")


def write_road_files(
    roads: DataFrame,
    folder: str,
    attributes: Sequence[str],
    layout: FileLayout = FileLayout(),
    *,
    country: str = "export_country",
    order_by: str | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Write or overwrite each country's files in ``folder`` and return one row per file.

    ``roads`` has the ``country`` column, the ``attributes``, WKT ``geometry`` and, unless it is in
    EPSG:4326, a ``crs``. Non-line geometries are written as null and counted in the result.
    Rows are assigned to part files in ``order_by`` order; the order within a file is undefined.
    To avoid stale parts, part files require an empty folder, as ``replace_road_files`` provides.

    Exports read from files have varying schemas. For these, ``headers`` gives each country's
    ``crs``, ``crs_definition``, ``column_types`` and ``extra_columns``, whose values come from the
    roads' ``extra_tags`` map. Every country in ``headers`` gets files, even without roads.
    """
    if layout.rows_per_file and storage.list_folder(folder, missing_ok=True):
        raise ValueError(
            f"Numbered pieces need an empty folder, which {folder} is not."
        )
    work_folder = (
        _get_work_folder(roads.sparkSession, folder)
        if "gpkg" in layout.formats
        else folder
    )
    plan = pin(_plan_files(roads, country, headers, layout))
    plan_stats = plan.agg(total("roads"), total("pieces"), F.count("*"), F.max("roads"))
    num_roads, num_parts, num_countries, max_roads = plan_stats.first()

    attribute_cols = [
        _cast_to_primitive(roads.schema[name]).alias(name) for name in attributes
    ]
    rows = roads.select(
        F.col(country).alias("country"),
        F.struct(*attribute_cols).alias("attributes"),
        "geometry",
        *([F.col(order_by).alias("order")] if order_by else []),
        *([] if headers is None else ["extra_tags"]),
    )
    if num_parts > num_countries:
        part_number = F.ceil(F.col("place") / layout.rows_per_file).cast("int")
        rows = number_rows(rows, ["country"], ["order"] if order_by else [])
    else:
        partition_cols = ["country"] if (max_roads or 0) <= SMALL_FILE_ROWS else []
        part_number = F.lit(1)
        rows = repartition_if_small(rows, *partition_cols)
    rows = rows.withColumn("piece", part_number).join(plan, "country")
    if headers is None:
        rows = rows.withColumn("extra_values", F.array().cast("array<string>"))
    else:
        rows = _align_extra_columns(rows, plan)

    # Several tasks per part make it unlikely that two large files hash to the same partition.
    cores = roads.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(cores, math.ceil(num_roads / ROWS_PER_TASK)), 8 * num_parts + 1)
    fragments = _build_fragments(_serialize_roads(rows, layout), layout)
    with_crs = fragments.join(plan.select("country", "crs_definition"), "country")
    written = _write(
        with_crs.repartition(num_tasks, "file_name"), folder, work_folder, layout.zipped
    )
    files_with_rejects = written.where(F.col("rejected_geometries") > 0)
    warn_about_rows(
        files_with_rejects.select("file_name", "rejected_geometries"),
        "Malformed or non-line geometries written as null",
    )
    return written


def replace_road_files(
    roads: DataFrame,
    folder: str,
    attributes: Sequence[str],
    layout: FileLayout = FileLayout(),
    **options,
) -> DataFrame:
    """Publish all roads as a new version of ``folder``, without carrying over existing files."""
    with VersionedFolder(folder).replacing() as version:
        return write_road_files(roads, version, attributes, layout, **options)


def _get_work_folder(spark: SparkSession, folder: str) -> str:
    """Return a folder for building GeoPackages. SQLite needs it mounted; the output need not be."""
    if mounted := storage.mounted_path(folder) or storage.mounted_path(
        intermediate_path(spark)
    ):
        return mounted
    raise ValueError(
        "GeoPackages are built in a folder that all executors have mounted."
        " Make the output folder or spark.checkpoint.dir such a folder, or write only GeoJSON."
    )


def _cast_to_primitive(field: StructField) -> Column:
    """Cast an attribute to a numeric, boolean or string type, which both formats support."""
    value, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return iso_time(value)
    if isinstance(dtype, FractionalType):
        return nan_to_null(value.cast("double"))
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return (
        value
        if isinstance(dtype, (IntegralType, BooleanType))
        else value.cast("string")
    )


def _plan_files(
    roads: DataFrame, country: str, headers: DataFrame | None, layout: FileLayout
) -> DataFrame:
    """Return each country's road count, part count (``pieces``), CRS and extra columns."""
    crs = F.col("crs") if "crs" in roads.columns else F.lit(geometry.WGS84)
    counts = roads.groupBy(F.col(country).alias("country"), crs.alias("crs")).agg(
        F.count("*").alias("roads")
    )
    empty_array = F.array().cast("array<string>")
    metadata = counts.withColumns(
        {
            "extra_columns": empty_array,
            "extra_types": empty_array,
            "crs_definition": F.get(empty_array, 0),
        }
    )
    if headers is not None:
        type_map = F.col("column_types")
        types = F.transform(
            "extra_columns", lambda name: F.coalesce(type_map[name], F.lit(TEXT))
        )
        metadata = metadata.union(
            headers.select(
                country, "crs", F.lit(0), "extra_columns", types, "crs_definition"
            )
        )
    num_parts = F.ceil(F.sum("roads") / F.lit(layout.rows_per_file))
    return metadata.groupBy("country").agg(
        F.sum("roads").alias("roads"),
        F.greatest(num_parts, F.lit(1)).alias("pieces"),
        F.min(F.when(F.col("crs").rlike(r"\AEPSG:[0-9]{1,9}\z"), F.col("crs"))).alias(
            "crs"
        ),
        *[
            F.max(name).alias(name)
            for name in ("extra_columns", "extra_types", "crs_definition")
        ],
    )


def _align_extra_columns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Align road values with their file's extra columns; add a placeholder row for empty files."""
    attribute_names = rows.schema["attributes"].dataType.names

    def resolve_name_collision(name: Column) -> Column:
        suffix_counts = F.sequence(F.lit(1), F.size("extra_columns"))
        suffixed = F.transform(
            suffix_counts, lambda n: F.concat(name, F.repeat(F.lit("_1"), n))
        )
        unused_name = F.array_except(suffixed, "extra_columns")[0]
        return F.when(name.isin(attribute_names), unused_name).otherwise(name)

    placeholders = plan.where(F.col("roads") == 0).withColumn("piece", F.lit(1))
    return rows.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "extra_values": F.transform(
                "extra_columns", lambda name: F.col("extra_tags")[name]
            ),
            "extra_columns": F.transform("extra_columns", resolve_name_collision),
        }
    )


def _cast_extra_values(common_type: str) -> Column:
    """Cast each extra value to its column's type, then to ``common_type``."""

    def cast_value(value: Column, column_type: Column) -> Column:
        casts = [
            F.when(column_type == name, value.cast(dtype))
            for name, dtype in _SPARK_TYPES.items()
        ]
        return F.coalesce(*[cast.cast(common_type) for cast in casts])

    return F.zip_with("extra_values", "extra_types", cast_value)


def _serialize_roads(rows: DataFrame, layout: FileLayout) -> DataFrame:
    """Build the columns each format needs, sorted by country and part within each partition."""
    wkt = F.col("geometry")
    part_number = F.when(F.col("pieces") > 1, F.col("piece"))
    status = geometry.status(wkt)
    has_attributes = bool(rows.schema["attributes"].dataType.names)
    columns = [
        "country",
        "piece",
        "crs",
        layout.naming.published_stem(F.col("country"), part_number).alias("stem"),
        F.col("attributes").isNotNull().alias("is_road"),
        (status == "rejected").alias("is_rejected"),
    ]
    if "gpkg" in layout.formats:
        geom_type = F.when(status.isin("ok", "empty"), geometry.line_type(wkt)).alias(
            "geometry_type"
        )
        lines = F.coalesce(geometry.coordinates(wkt), F.array()).alias("lines")
        extras = [
            "extra_columns",
            "extra_types",
            _cast_extra_values("string").alias("extra_values"),
        ]
        columns += [
            *extras,
            geom_type,
            lines,
            F.col("crs_definition").isNotNull().alias("is_defined"),
        ]
        columns += ["attributes"] if has_attributes else []
    if "geojson" in layout.formats:
        columns.append(_to_feature_json(has_attributes).alias("feature"))
    return rows.sortWithinPartitions("country", "piece").select(*columns)


def _to_feature_json(has_attributes: bool) -> Column:
    json_options = {"ignoreNullFields": "false"}
    attrs = F.to_json("attributes", json_options)
    extras = F.to_json(
        F.map_from_arrays("extra_columns", _cast_extra_values("variant")), json_options
    )
    merged = F.concat(
        F.left(attrs, F.length(attrs) - 1), F.lit(","), F.substr(extras, F.lit(2))
    )
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        (
            F.when(F.size("extra_columns") > 0, merged).otherwise(attrs)
            if has_attributes
            else extras
        ),
        F.lit(',"geometry":'),
        F.coalesce(geometry.to_geojson(F.col("geometry")), F.lit("null")),
        F.lit("}"),
    )


def _build_fragments(serialized_roads: DataFrame, layout: FileLayout) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in group_batches_by_key(batches, "stem"):
            yield from (_encode_batch(batch, layout) for batch in group)

    prepare_workers(serialized_roads.sparkSession)
    return serialized_roads.mapInArrow(encode_partition, from_arrow_schema(_FRAGMENTS))


def _write(
    fragments: DataFrame, folder: str, work_folder: str, zipped: bool
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in group_batches_by_key(batches, "file_name"):
            yield _assemble_file(iter_rows(group), folder, work_folder, zipped)

    storage.make_folder(folder)
    sorted_fragments = fragments.sortWithinPartitions("file_name")
    return materialize(
        sorted_fragments.mapInArrow(write_partition, from_arrow_schema(_WRITTEN))
    )


def _encode_batch(batch: pa.RecordBatch, layout: FileLayout) -> pa.RecordBatch:
    """Encode a batch as one fragment per format. All its roads must belong to the same part."""
    metadata = {
        name: batch[name][0].as_py() for name in _OF_PIECE & set(batch.schema.names)
    }
    roads = batch if metadata["is_road"] else batch.slice(0, 0)
    counts = {
        "features": roads.num_rows,
        "rejected_geometries": roads["is_rejected"].true_count,
    }
    fragments = []
    for ext in layout.formats:
        if ext == "geojson":
            content = geojson.pack(roads)
        else:
            srs = geopackage.srs_id(metadata["crs"], metadata["is_defined"])
            extra_schema = (
                batch[name][0].values for name in ("extra_columns", "extra_types")
            )
            extras = dict(
                zip(*(array.to_numpy(zero_copy_only=False) for array in extra_schema))
            )
            content = geopackage.pack(roads, srs, extras)
        name = (
            f"{metadata['stem']}.{ext}.zip"
            if layout.zipped
            else f"{metadata['stem']}.{ext}"
        )
        fragments.append({**metadata, **counts, "file_name": name, "content": content})
    return pa.RecordBatch.from_pylist(fragments, _FRAGMENTS)


@contextmanager
def _create_zip_member(path: str, member_name: str) -> Iterator[BinaryIO]:
    member = zipfile.ZipInfo(member_name, time.gmtime()[:6])
    member.compress_type, member.compress_level = zipfile.ZIP_DEFLATED, 1
    member.external_attr = 0o644 << 16
    with storage.create_file(path) as stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(member, "w", force_zip64=True) as content:
            yield content


def _write_geopackage(
    fragments: Iterator[bytes], stream: BinaryIO, work_path: str, *header: str | None
) -> None:
    """Write a GeoPackage, using a temporary file next to ``work_path`` for multiple fragments."""
    first_fragments = list(islice(fragments, 2))
    if len(first_fragments) == 1:
        stream.write(geopackage.build_in_memory(*first_fragments, *header))
        return
    with storage.draft_beside(work_path) as temp_path:
        geopackage.write_geopackage(
            chain(first_fragments, fragments), temp_path, *header
        )
        with storage.open_file(temp_path) as source:
            shutil.copyfileobj(source, stream)


def _assemble_file(
    fragments: Iterator[dict], folder: str, work_folder: str, zipped: bool
) -> pa.RecordBatch:
    """Stream fragments into their output file and return a summary row with its counts."""
    first = next(fragments)
    summary = {**first, **dict.fromkeys(_COUNTS, 0)}

    def iter_contents() -> Iterator[bytes]:
        for fragment in chain([first], fragments):
            summary.update({name: summary[name] + fragment[name] for name in _COUNTS})
            yield fragment["content"]

    if "/" in first["file_name"]:
        raise ValueError(f"{first['file_name']!r} cannot be a file name.")
    path = storage.join(folder, first["file_name"])
    member = first["file_name"].removesuffix(".zip")
    stem, _, ext = member.rpartition(".")
    with (
        _create_zip_member(path, member) if zipped else storage.create_file(path)
    ) as stream:
        if ext == "geojson":
            geojson.write_feature_collection(
                iter_contents(), stream, stem, first["crs"]
            )
        else:
            work_path = storage.join(work_folder, member)
            _write_geopackage(
                iter_contents(),
                stream,
                work_path,
                stem,
                first["crs"],
                first["crs_definition"],
            )
    return pa.RecordBatch.from_pylist([summary], _WRITTEN)
