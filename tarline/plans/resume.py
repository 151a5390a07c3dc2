"""Publish enriched roads in resumable batches."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.measures import km
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.functions.surface import PAVED
from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_files
from tarline.operators.predictions import current, filter_by_countries
from tarline.operators.scale import pin
from tarline.operators.shapes import with_published_geometry
from tarline.operators.stats import LABEL_COLUMN
from tarline.versions import Table

COUNTRIES_PER_COMMIT = 64


class ResumablePublication:
    """A table of enriched roads that is written in batches of countries.

    The checkpoint of finished countries is committed together with their rows. After an
    interruption, uncommitted rows are ignored and their countries are reprocessed.
    """

    def __init__(
        self, spark: SparkSession, path: str, naming: NamingConvention = DEFAULT_NAMING
    ) -> None:
        self.table = Table(spark, path, partition_by=["export_country"])
        self.naming = naming

    def finished(self) -> dict[str, int]:
        """Map each finished country to the number of the run that committed it."""
        return self.table.notes().get("finished_in_run", {})

    def pending(self, exports: DataFrame) -> DataFrame:
        """Return the unpublished countries, sorted, each with its selected ``file_name``."""
        selected_files = select_export_files(exports, self.naming)
        return selected_files.filter(
            ~F.col("export_country").isin(list(self.finished()))
        ).orderBy("export_country")

    def steps(
        self,
        exports: DataFrame,
        predictions: DataFrame,
        surface_classes: DataFrame,
        countries_per_commit: int = COUNTRIES_PER_COMMIT,
    ) -> Iterator[list[str]]:
        """Publish the pending countries in batches, yielding the countries in each commit."""
        run_number = max(self.finished().values(), default=0) + 1
        file_names = pin(exports.select("file_name").distinct())
        # If there are no countries, commit one empty batch so the table is still created.
        while (
            batch := self.pending(file_names).take(countries_per_commit)
        ) or not self.table.exists():
            countries = [row.export_country for row in batch]
            batch_exports = exports.filter(
                F.col("file_name").isin([row.file_name for row in batch])
            )
            roads = batch_exports.join(
                select_export_files(file_names, self.naming), "file_name"
            )
            enriched = enrich_roads(
                roads,
                filter_by_countries(current(predictions, self.naming), countries),
                surface_classes,
            )
            checkpoint = {**self.finished(), **dict.fromkeys(countries, run_number)}
            self.table.append(
                with_published_geometry(enriched), {"finished_in_run": checkpoint}
            )
            yield countries

    def run(
        self,
        exports: DataFrame,
        predictions: DataFrame,
        surface_classes: DataFrame,
        countries_per_commit: int = COUNTRIES_PER_COMMIT,
    ) -> list[str]:
        """Publish all pending countries and return them. No rows are written if none are pending."""
        commits = self.steps(
            exports, predictions, surface_classes, countries_per_commit
        )
        return [country for countries in commits for country in countries]

    def summary(self) -> DataFrame:
        """Return each country's metrics and the number of the run that committed it."""
        run_by_country = F.from_json(
            F.lit(json.dumps(self.finished())), "map<string,int>"
        )
        return (
            self.table.read()
            .groupBy("export_country")
            .agg(
                run_by_country[F.col("export_country")].alias("finished_in_run"),
                F.count("*").alias("road_rows"),
                F.count_distinct("feature_id").alias("roads"),
                F.count_if(F.col(LABEL_COLUMN) == PAVED).alias("paved_rows"),
                km("osm_length").alias("total_road_length"),
            )
        )
