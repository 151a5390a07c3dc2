"""Length metrics, in kilometres, for paved, unpaved, unlabelled and model-provided roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.measures import km
from tarline.functions.surface import PAVED, UNPAVED

LABEL_COLUMN = "combined_surface_DL_priority"
METRIC_INPUT_COLUMNS = ("osm_length", LABEL_COLUMN, "surface", "predicted_length")

# Columns a file needs for each metric, including those required by the preceding metrics.
METRIC_REQUIRED_COLUMNS = {
    "total_road_length": ("osm_length",),
    "total_unpaved_length": ("osm_length", LABEL_COLUMN),
    "total_paved_length": ("osm_length", LABEL_COLUMN),
    "total_missing_length": ("osm_length", LABEL_COLUMN),
    "provided_length": METRIC_INPUT_COLUMNS,
}
METRICS = tuple(METRIC_REQUIRED_COLUMNS)


def length_metrics() -> list[Column]:
    """Return aggregate expressions for the five length metrics over published rows.

    Roads are classified by the model-first label; an unexpected label counts only in the total.
    ``provided_length`` is the coverage the model adds to OSM: the predicted length of roads
    without a surface tag.
    """
    label = F.col(LABEL_COLUMN)
    return [
        km("osm_length").alias("total_road_length"),
        km("osm_length", label == UNPAVED).alias("total_unpaved_length"),
        km("osm_length", label == PAVED).alias("total_paved_length"),
        km("osm_length", label.isNull()).alias("total_missing_length"),
        km("predicted_length", F.col("surface").isNull()).alias("provided_length"),
    ]


def road_stats(roads: DataFrame, country_column: str = "export_country") -> DataFrame:
    """Compute length metrics directly from published rows, grouped by lower-cased country."""
    return roads.groupBy(F.lower(country_column).alias("country")).agg(
        *length_metrics()
    )


def validate_file_stats(raw_stats: DataFrame) -> DataFrame:
    """Add a ``status`` to per-file metrics and null out those that cannot be computed.

    ``raw_stats`` holds each file's ``error``, ``columns``, ``features`` and raw metrics. Zero means
    "no matching roads", so an unreadable file or a missing column must produce null instead.
    """
    is_readable = F.col("error").isNull()

    def has_columns(columns: tuple[str, ...]) -> Column:
        return is_readable & (
            F.size(F.array_except(F.lit(list(columns)), "columns")) == 0
        )

    status = (
        F.when(~is_readable, "unreadable")
        .when(has_columns(METRIC_INPUT_COLUMNS), "ok")
        .otherwise("missing_column")
    )
    return raw_stats.select(
        "file_name",
        "country",
        "piece",
        status.alias("status"),
        F.when(is_readable, F.col("features")).alias("features"),
        *[
            F.when(has_columns(required_columns), F.col(metric)).alias(metric)
            for metric, required_columns in METRIC_REQUIRED_COLUMNS.items()
        ],
    )


def sum_file_stats(file_stats: DataFrame) -> DataFrame:
    """Sum per-file metrics by country. A metric is null only if it is null for every file."""
    return file_stats.groupBy("country").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") == "unreadable").alias("unreadable_files"),
        *[F.sum(metric).alias(metric) for metric in METRICS],
    )
