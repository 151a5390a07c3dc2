"""Select one export file per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.scale import prepare_lookup, explode_non_null


def extract_file_countries(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Parse ``export_country`` once per distinct ``file_name``, dropping files without one."""
    country = explode_non_null(naming.export_country(F.col("file_name")))
    return files.select("file_name").distinct().withColumn("export_country", country)


def select_export_files(
    files: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Select the minimum ``file_name`` per ``export_country``, so listing order has no effect."""
    return (
        extract_file_countries(files, naming)
        .groupBy("export_country")
        .agg(F.min("file_name").alias("file_name"))
    )


def select_export_roads(
    exports: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return the rows from the selected files, with ``export_country`` added."""
    return exports.join(
        prepare_lookup(select_export_files(exports, naming)), "file_name"
    )


def manifest(files: DataFrame, naming: NamingConvention = DEFAULT_NAMING) -> DataFrame:
    """Add ``format``, ``export_country`` and ``status`` to a DataFrame of distinct file names."""
    file_name = F.col("file_name")
    selected_files = select_export_files(files, naming).select(
        "file_name", F.lit(True).alias("is_chosen")
    )
    file_metadata = files.join(selected_files, "file_name", "left").withColumns(
        {
            "format": naming.export_format(file_name),
            "export_country": naming.export_country(file_name),
        }
    )
    status = (
        F.when(F.col("format").isNull(), "unsupported")
        .when(F.col("export_country").isNull(), "no_country")
        .when(F.col("is_chosen"), "chosen")
        .otherwise("superseded")
    )
    other_columns = [column for column in files.columns if column != "file_name"]
    return file_metadata.select(
        "file_name", "format", "export_country", status.alias("status"), *other_columns
    )
