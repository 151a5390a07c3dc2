"""Read the roads of a published release or compute its per-file length metrics in kilometres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.scale import prepare_lookup
from tarline.operators.stats import (
    METRIC_INPUT_COLUMNS,
    validate_file_stats,
    length_metrics,
)
from tarline.reporting import warn_about_rows
from tarline.schemas import CORE_COLUMNS
from tarline.sources.scan import attribute, scan_files

# Data types of the non-string published columns.
_COLUMN_TYPES = {
    "urban": "int",
    "osm_id": "bigint",
    "pred_label": "int",
    "osm_changeset_timestamp": "timestamp_ntz",
    "DL_mean_timestamp": "timestamp_ntz",
    "osm_length": "double",
    "predicted_length": "double",
    "n_of_predictions_used": "bigint",
}
_COLUMN_ALIASES = {"DL_mean_timestamp": ("DL_mean_timestamp", "dl_mean_timestamp")}


def _get_aliases(name: str) -> tuple[str, ...]:
    return _COLUMN_ALIASES.get(name, (name,))


def _cast_attribute(name: str) -> Column:
    return F.coalesce(*map(attribute, _get_aliases(name))).try_cast(
        _COLUMN_TYPES.get(name, "string")
    )


def file_key_columns(naming: NamingConvention = DEFAULT_NAMING) -> dict[str, Column]:
    """Return expressions that parse ``country`` and ``piece`` from ``file_name``."""
    name = F.col("file_name")
    return {
        "country": naming.published_country(name),
        "piece": naming.published_piece(name),
    }


def deduplicate_file_names(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return the ``file_name`` that sorts first for each country and piece.

    This avoids double counting data that is published in multiple formats.
    """
    keyed_files = (
        files.select("file_name")
        .withColumns(file_key_columns(naming))
        .filter(F.col("country").isNotNull())
    )
    return keyed_files.groupBy("country", "piece").agg(
        F.min("file_name").alias("file_name")
    )


def deduplicate_files(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Keep one file per country and piece, chosen by name before content is shuffled or decoded."""
    return files.join(
        prepare_lookup(deduplicate_file_names(files, naming).select("file_name")),
        "file_name",
        "left_semi",
    )


def read_published(
    files: DataFrame,
    columns: Sequence[str] = CORE_COLUMNS,
    *,
    geometry: bool = False,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Read published roads: ``file_name``, ``position``, ``country``, ``piece`` and ``columns``.

    Columns missing from a file are null. Unreadable files are logged and skipped.
    """
    source_columns = [alias for name in columns for alias in _get_aliases(name)]
    scan = scan_files(
        deduplicate_files(files, naming), columns=source_columns, geometry=geometry
    ).stored()
    warn_about_rows(scan.errors(), "Unreadable published files")
    return scan.features(**file_key_columns(naming)).select(
        "file_name",
        "position",
        "country",
        "piece",
        *[_cast_attribute(name).alias(name) for name in columns],
        *(["crs", "geometry"] if geometry else []),
    )


def compute_file_metrics(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Compute the status, feature count and five length metrics for each deduplicated file.

    Only the four metric input columns are decoded, and they are aggregated in the same pass.
    """
    scan = scan_files(
        deduplicate_files(files, naming), columns=METRIC_INPUT_COLUMNS, geometry=False
    )
    typed_columns = {name: _cast_attribute(name) for name in METRIC_INPUT_COLUMNS}
    file_metrics = scan.transform(lambda df: df.withColumns(typed_columns)).files(
        *length_metrics()
    )
    return validate_file_stats(file_metrics.withColumns(file_key_columns(naming)))
