"""Ingest a catalog snapshot into a download directory and load export files into a road table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline import storage
from tarline.functions.measures import total
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.catalog import (
    take_first_countries,
    get_latest_resources,
    resources,
)
from tarline.operators.scale import pin
from tarline.reporting import warn_about_rows
from tarline.runtime import run_concurrently
from tarline.sinks.reports import write_manifest
from tarline.sources.archives import SKIPPED_EXTENSIONS, unpack_apart, unpack_together
from tarline.sources.scan import Scan
from tarline.versions import Table, VersionedFolder


def validate_catalog(
    catalog: DataFrame, rejected_path: str, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Assign each resource a status and write the invalid ones to a table for catalog maintainers."""
    validated = resources(catalog, naming)
    Table(catalog.sparkSession, rejected_path).replace(
        validated.filter(F.col("status") != "ok")
    )
    return validated


def ingest_catalog(
    catalog: DataFrame,
    archives: DataFrame,
    download_dir: str,
    manifest_path: str,
    *,
    naming: NamingConvention = DEFAULT_NAMING,
    limit: int | None = None,
    skipped: Sequence[str] = SKIPPED_EXTENSIONS,
) -> DataFrame:
    """Record each country's latest export in the manifest and extract it into ``download_dir``.

    Each run writes a new version of the directory, so stale exports never remain active.
    ``limit`` restricts extraction to the first N countries in the catalog, for trial runs.
    Returns each selected country's resource with its ``status`` (ok, missing or bad_archive),
    ``files`` and ``bytes``.
    """
    latest_resources = pin(get_latest_resources(catalog, naming))
    selected_resources = (
        latest_resources
        if limit is None
        else take_first_countries(latest_resources, limit)
    )
    selected_archives = archives.join(selected_resources, "download_url", "left_semi")
    with VersionedFolder(download_dir).replacing() as version_dir:
        members, _ = run_concurrently(
            catalog.sparkSession,
            lambda: unpack_together(selected_archives, version_dir, skipped),
            lambda: write_manifest(latest_resources, manifest_path),
        )
    archive_stats = members.groupBy("download_url").agg(
        F.min("status").alias("found"),
        F.count("member").alias("files"),
        total("bytes").alias("bytes"),
    )
    status = F.when(F.col("found") == "no_members", "ok").otherwise(
        F.coalesce("found", F.lit("missing"))
    )
    summary = pin(
        selected_resources.join(archive_stats, "download_url", "left")
        .fillna(0, ["files", "bytes"])
        .select(
            "country",
            "dataset_index",
            "resource_index",
            "name",
            "download_url",
            "created",
            status.alias("status"),
            "files",
            "bytes",
        )
    )
    warn_about_rows(
        summary.filter(F.col("status") != "ok").select("country", "status"),
        "Countries not unpacked",
    )
    return summary


def extract_archives(
    archives: DataFrame, output_dir: str, skipped: Sequence[str] = SKIPPED_EXTENSIONS
) -> DataFrame:
    """Extract each archive into its own directory and return the archive members."""
    members = unpack_apart(archives, output_dir, skipped).drop("relative_path")
    warn_about_rows(
        members.filter(F.col("status") != "ok").select("download_url", "status"),
        "Archives not unpacked",
    )
    return members


def load_exports(
    scan: Scan, output_dir: str, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Write scanned exports to the ``roads`` and ``files`` tables and return the roads.

    ``roads`` stores all attributes in one map keyed by source column name, so files with different
    columns share a schema. ``files`` records each file's columns, in order, and its read status.
    """
    spark = scan.rows.sparkSession
    scan = scan.stored()
    file_format = naming.export_format(F.col(scan.keys[-1]))

    def write_files_table() -> None:
        status = F.when(F.col("error").isNull(), "ok").otherwise("unreadable")
        file_metadata = scan.files().withColumns(
            {"format": file_format, "status": status}
        )
        files = Table(spark, storage.join(output_dir, "files")).replace(file_metadata)
        warn_about_exports(files, scan.keys[-1])

    def write_roads_table() -> DataFrame:
        features = scan.features(format=file_format)
        return Table(spark, storage.join(output_dir, "roads")).replace(features)

    roads, _ = run_concurrently(spark, write_roads_table, write_files_table)
    return roads


def warn_about_exports(files: DataFrame, name_column: str) -> None:
    """Log a warning for scanned files that are unreadable or contain non-line features."""
    non_line_count = F.col("non_line_features")
    non_line_message = F.when(
        non_line_count > 0,
        F.format_string("has %d features that are not lines", non_line_count),
    )
    problem = F.coalesce(
        F.concat(F.lit("is unreadable: "), "error"), non_line_message
    ).alias("problem")
    warn_about_rows(files.select(name_column, problem).dropna(), "Faulty exports")
