"""Command-line interface for the batch jobs, configured by a single settings file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarline.operators.predictions import current
from tarline.plans.backfill import publish_backfill
from tarline.plans.coverage import (
    audit_stats_file,
    report_country_stats,
    write_prediction_tree,
)
from tarline.plans.enrich import enrich_export_files, publish_enriched
from tarline.plans.ingest import ingest_catalog
from tarline.plans.quarantine import validate_predictions
from tarline.plans.release import run_release
from tarline.runtime import session_builder
from tarline.settings import Settings
from tarline.sinks.road_files import FileLayout


def ingest(spark: SparkSession, settings: Settings) -> None:
    """Extract each country's latest export into downloads/."""
    inputs = settings.open_inputs(spark)
    ingest_catalog(
        inputs.dataset_catalog(),
        inputs.export_archives(),
        settings.folder("downloads"),
        settings.manifest_path,
        naming=settings.naming,
        limit=settings.trial_countries,
        skipped=settings.skipped_endings,
    )


def validate(spark: SparkSession, settings: Settings) -> None:
    """Validate predictions and split them into validated/accepted and validated/quarantine."""
    validate_predictions(
        settings.open_inputs(spark).predictions(), settings.folder("validated")
    )


def partition(spark: SparkSession, settings: Settings) -> None:
    """Write the current predictions to prediction_tree/, partitioned by continent and country."""
    predictions = current(settings.open_inputs(spark).predictions(), settings.naming)
    write_prediction_tree(predictions, settings.folder("prediction_tree"))


def enrich(spark: SparkSession, settings: Settings) -> None:
    """Enrich road_exports (falling back to export_folder, then downloads/) into enriched/."""
    inputs = settings.open_inputs(spark)
    layout = FileLayout(
        zipped=True, rows_per_file=settings.rows_per_file, naming=settings.naming
    )
    sources = (inputs.predictions(), inputs.surface_classes())
    outputs = (settings.folder("enriched"), layout, settings.report_names)
    if "road_exports" in settings.inputs:
        publish_enriched(inputs.road_exports(), *sources, *outputs)
    else:
        folder = settings.inputs.get("export_folder", settings.folder("downloads"))
        enrich_export_files(folder, *sources, *outputs)


def backfill(spark: SparkSession, settings: Settings) -> None:
    """Backfill the configured countries that have no export, writing to backfilled/."""
    inputs = settings.open_inputs(spark)
    layout = FileLayout(naming=settings.naming)
    for entry in settings.backfills:
        publish_backfill(
            inputs.predictions(),
            inputs.osm_elements(),
            entry,
            settings.folder("backfilled"),
            layout,
        )


def stats(spark: SparkSession, settings: Settings) -> None:
    """Write per-country road lengths, in kilometres, for the published files."""
    report_country_stats(
        settings.open_inputs(spark).published_files(),
        settings.stats_path,
        settings.naming,
    )


def audit(spark: SparkSession, settings: Settings) -> None:
    """Reconcile the statistics with the prediction folders and write reports to audit/."""
    inputs = settings.open_inputs(spark)
    audit_stats_file(
        settings.stats_path,
        inputs.folder_entries(),
        inputs.country_codes(),
        settings.folder("audit"),
        country_column=settings.stats_columns[0],
        total_column=settings.stats_columns[1],
        report_names=settings.report_names,
    )


def release(spark: SparkSession, settings: Settings) -> None:
    """Run enrich, backfill, stats and audit together, writing all roads to the roads/ table."""
    run_release(spark, settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tarline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (ingest, validate, partition, enrich, backfill, stats, audit, release):
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--config", required=True, help="path of the JSON settings file"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = session_builder(f"tarline {args.job.__name__}").getOrCreate()
    args.job(spark, Settings.from_file(spark, args.config))
