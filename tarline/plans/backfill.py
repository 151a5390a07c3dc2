"""Backfill jobs for countries that have predictions but no export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.backfill import (
    BACKFILL_ATTRIBUTES,
    backfill_roads,
    filter_by_countries,
    exclude_exported_countries,
)
from tarline.operators.exports import select_export_files
from tarline.operators.predictions import current, filter_by_source_file
from tarline.reporting import LOGGER
from tarline.runtime import materialize
from tarline.settings import Backfill
from tarline.sinks.road_files import FileLayout, write_road_files
from tarline.versions import Table


def publish_backfill(
    predictions: DataFrame,
    elements: DataFrame,
    config: Backfill,
    output_dir: str,
    layout: FileLayout = FileLayout(),
) -> DataFrame:
    """Write the configured countries' files to ``output_dir`` and return their rows.

    Multiple backfills can share a directory: each overwrites only the files for its own countries.
    """
    selected_predictions = filter_by_countries(
        filter_by_source_file(predictions, config.files), config.countries
    )
    roads = materialize(backfill_roads(selected_predictions, elements))
    written_files = write_road_files(
        roads, output_dir, BACKFILL_ATTRIBUTES, layout, country="output_country"
    )
    published_countries = {
        row.country for row in written_files.select("country").distinct().collect()
    }
    for country in sorted(set(config.countries.values()) - published_countries):
        LOGGER.warning("%s has no predictions and gets no file.", country)
    return roads


def backfill_missing_countries(
    predictions: DataFrame,
    elements: DataFrame,
    export_files: DataFrame,
    country_codes: DataFrame,
    table_path: str,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Backfill every known country that has no export into a table partitioned by country."""
    exported_countries = select_export_files(export_files, naming).select(
        "export_country"
    )
    backfill_predictions = exclude_exported_countries(
        current(predictions, naming), country_codes, exported_countries
    )
    table = Table(predictions.sparkSession, table_path, partition_by=["output_country"])
    return table.replace(backfill_roads(backfill_predictions, elements))
