"""Named job inputs, each read with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarline import schemas, storage
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.functions.surface import SURFACE_TAGS
from tarline.runtime import create_local_dataframe, run_concurrently
from tarline.sources.deliveries import read_prediction_files
from tarline.sources.exports import to_export_table, scan_export_folder
from tarline.sources.folders import list_files, list_tree

TABLES = {
    "predictions": schemas.PREDICTIONS,
    "road_exports": schemas.ROAD_EXPORTS,
    "osm_elements": schemas.OSM_ELEMENTS,
    "dataset_catalog": schemas.DATASET_CATALOG,
    "export_archives": schemas.EXPORT_ARCHIVES,
    "published_files": schemas.PUBLISHED_FILES,
    "folder_entries": schemas.FOLDER_ENTRIES,
    "country_codes": schemas.COUNTRY_CODES,
    "surface_classes": schemas.SURFACE_CLASSES,
}

# Raw source files or folders that can be supplied instead of the corresponding table.
RAW_INPUTS = (
    "prediction_files",
    "catalog_json",
    "archive_paths",
    "export_folder",
    "published_folder",
    "prediction_tree",
)


def default_surface_classes(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table of surface tags and their classes."""
    rows = [(tag, label) for label, tags in SURFACE_TAGS.items() for tag in tags]
    return create_local_dataframe(spark, rows, schemas.SURFACE_CLASSES)


def iso_country_codes(spark: SparkSession) -> DataFrame:
    """Return the ISO 3166-1 alpha-2 and alpha-3 codes provided by the Java runtime."""
    locale = spark.sparkContext._jvm.java.util.Locale
    rows = [
        (code, locale("", code).getISO3Country()) for code in locale.getISOCountries()
    ]
    return create_local_dataframe(spark, rows, schemas.COUNTRY_CODES)


@dataclass(frozen=True)
class Inputs:
    """Reads job inputs from paths keyed by a name in ``TABLES`` (Parquet) or ``RAW_INPUTS``."""

    spark: SparkSession
    paths: Mapping[str, str]
    naming: NamingConvention = DEFAULT_NAMING

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from a folder that stores each table as ``<name>.parquet``."""
        return cls(
            spark, {name: storage.join(folder, f"{name}.parquet") for name in TABLES}
        )

    def _table(self, name: str) -> DataFrame:
        if name not in self.paths:
            raise KeyError(f"No path is given for the input {name}.")
        return self.spark.read.schema(TABLES[name]).parquet(self.paths[name])

    def check(self, *names: str) -> None:
        """Raise a SchemaError unless the named tables have their declared columns and types.

        Reading with a declared schema would silently fill a missing column with nulls.
        """

        def validate_schema(name: str) -> None:
            actual_schema = self.spark.read.parquet(self.paths[name]).schema
            schemas.require_columns(actual_schema, TABLES[name], name)

        configured_names = [name for name in names if name in self.paths]
        run_concurrently(
            self.spark, *[partial(validate_schema, name) for name in configured_names]
        )

    def predictions(self) -> DataFrame:
        """Read all delivered predictions from the table or the ``prediction_files`` folder."""
        if folder := self.paths.get("prediction_files"):
            return read_prediction_files(
                self.spark, folder, self.naming.all_predictions
            )
        return self._table("predictions")

    def road_exports(self) -> DataFrame:
        """Read all export features from the table, or decode them from ``export_folder``."""
        if "road_exports" not in self.paths and (
            folder := self.paths.get("export_folder")
        ):
            scan = scan_export_folder(self.spark, folder, naming=self.naming)
            return to_export_table(scan.features())
        return self._table("road_exports")

    def osm_elements(self) -> DataFrame:
        """Read raw OSM elements with their tags."""
        return self._table("osm_elements")

    def dataset_catalog(self) -> DataFrame:
        """Read a catalog snapshot from the table or ``catalog_json`` (one dataset per line)."""
        if path := self.paths.get("catalog_json"):
            return self.spark.read.schema(schemas.DATASET_CATALOG).json(
                path, mode="FAILFAST"
            )
        return self._table("dataset_catalog")

    def export_archives(self) -> DataFrame:
        """Read fetched archives by URL, with ``content`` or a ``path`` from ``archive_paths``."""
        if path := self.paths.get("archive_paths"):
            return self.spark.read.schema(schemas.ARCHIVE_PATHS).parquet(path)
        return self._table("export_archives")

    def published_files(self) -> DataFrame:
        """Return a release's files from the table or by listing ``published_folder``."""
        if folder := self.paths.get("published_folder"):
            return list_files(self.spark, folder)
        return self._table("published_files")

    def folder_entries(self) -> DataFrame:
        """Return the prediction tree's entries from the table or by listing ``prediction_tree``."""
        if folder := self.paths.get("prediction_tree"):
            return list_tree(self.spark, folder)
        return self._table("folder_entries")

    def country_codes(self) -> DataFrame:
        """Return alpha-2 and alpha-3 codes from the table, defaulting to ISO 3166-1."""
        has_table = "country_codes" in self.paths
        return (
            self._table("country_codes") if has_table else iso_country_codes(self.spark)
        )

    def surface_classes(self) -> DataFrame:
        """Return each surface tag's class from the table, defaulting to the built-in lookup."""
        has_table = "surface_classes" in self.paths
        return (
            self._table("surface_classes")
            if has_table
            else default_surface_classes(self.spark)
        )
