"""Configuration shared by all jobs: input paths, output folder, naming and backfills."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tarline import storage
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.runtime import qualify_path
from tarline.sources.archives import SKIPPED_EXTENSIONS
from tarline.sources.inputs import RAW_INPUTS, TABLES, Inputs

STATS_FILE = "new_country_stats.csv"
MANIFEST_FILE = "country_data.json"


@dataclass(frozen=True)
class Backfill:
    """Countries to backfill (alpha-2 code to published code) and the prediction files to read."""

    countries: Mapping[str, str]
    files: str = DEFAULT_NAMING.current_predictions


SMALL_COUNTRIES = Backfill({"TJ": "TJK", "XK": "XKK"})
UNITED_STATES = Backfill({"US": "USA"}, files=DEFAULT_NAMING.all_predictions)
DEFAULT_BACKFILLS = (SMALL_COUNTRIES, UNITED_STATES)


@dataclass(frozen=True)
class Settings:
    """Job configuration.

    ``rows_per_file``, if set, splits larger enriched countries into numbered part files.
    ``report_names`` overrides the file names of individual lists, ``stats`` or ``manifest``.
    ``stats_columns`` names the country and total columns of an external statistics file.
    ``trial_countries`` limits ingestion to the first N countries in the catalog.
    """

    inputs: Mapping[str, str]
    output: str
    naming: NamingConvention = DEFAULT_NAMING
    backfills: tuple[Backfill, ...] = DEFAULT_BACKFILLS
    rows_per_file: int | None = None
    report_names: Mapping[str, str] = field(default_factory=dict)
    stats_columns: Sequence[str] = ("country", "total_road_length")
    skipped_endings: Sequence[str] = SKIPPED_EXTENSIONS
    trial_countries: int | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.inputs) - {*TABLES, *RAW_INPUTS}):
            raise ValueError(f"Unknown inputs: {', '.join(unknown)}")

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Settings:
        """Load settings from a JSON file, resolving relative paths against its folder."""
        config = storage.read_json(path)
        base_dir = posixpath.dirname(storage.mounted_path(path) or path)

        def resolve_path(entry: str) -> str:
            return (
                entry
                if storage.has_scheme(entry)
                else qualify_path(spark, posixpath.join(base_dir, entry))
            )

        config["inputs"] = {
            name: resolve_path(entry) for name, entry in config["inputs"].items()
        }
        config["output"] = resolve_path(config["output"])
        config["naming"] = NamingConvention(**config.get("naming", {}))
        if "backfills" in config:
            config["backfills"] = tuple(
                Backfill(**entry) for entry in config["backfills"]
            )
        return cls(**config)

    def open_inputs(self, spark: SparkSession) -> Inputs:
        """Return the readers for the configured inputs."""
        return Inputs(spark, self.inputs, self.naming)

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the output folder."""
        return storage.join(self.output, name)

    @property
    def stats_path(self) -> str:
        """Output path of the country statistics, which the audit also reads."""
        return self.folder(self.report_names.get("stats", STATS_FILE))

    @property
    def manifest_path(self) -> str:
        """Path of the manifest that records the export selected for each country."""
        return self.folder(self.report_names.get("manifest", MANIFEST_FILE))
