"""Release statistics and coverage reports that reconcile a release with its inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.operators.coverage import (
    AUDIT_LISTS,
    MERGE_LISTS,
    audit_coverage,
    compute_merge_coverage,
)
from tarline.operators.scale import pin
from tarline.operators.stats import METRICS, sum_file_stats
from tarline.reporting import LOGGER
from tarline.runtime import run_concurrently
from tarline.sinks.reports import write_csv, write_lists
from tarline.sources.published import compute_file_metrics
from tarline.sources.reports import read_country_totals
from tarline.versions import Table


def resolve_list_file_names(
    list_names: Sequence[str], report_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each list to its file name: ``<list>.csv``, unless overridden in ``report_names``."""
    return {name: (report_names or {}).get(name, f"{name}.csv") for name in list_names}


def report_merge_coverage(
    export_countries: DataFrame,
    predictions: DataFrame,
    output_dir: str,
    report_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the lists of countries with an export, with predictions, or with both."""
    coverage = pin(compute_merge_coverage(export_countries, predictions))
    write_lists(
        coverage,
        "country_iso_a3",
        output_dir,
        resolve_list_file_names(MERGE_LISTS, report_names),
    )
    return coverage


def report_country_stats(
    files: DataFrame, stats_path: str, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Write road length in kilometres per country as CSV; skip if there are no published files.

    Per-file status and metrics are written to the table ``<stats_path>.files``.
    """
    spark = files.sparkSession
    file_metrics = pin(compute_file_metrics(files, naming))
    stats = sum_file_stats(file_metrics).select("country", *METRICS)
    if file_metrics.isEmpty():
        LOGGER.warning(
            "No file is named like a published one, so no statistics are written."
        )
        return stats
    unreadable_files = file_metrics.filter(F.col("status") == "unreadable")
    table = Table(spark, f"{stats_path}.files")
    unreadable_count, *_ = run_concurrently(
        spark,
        unreadable_files.count,
        lambda: write_csv(stats, stats_path),
        lambda: table.replace(file_metrics),
    )
    if unreadable_count:
        LOGGER.warning(
            "%d published files are unreadable; %s lists them.",
            unreadable_count,
            table.path,
        )
    return stats


def report_audit(
    stats: DataFrame,
    folder_entries: DataFrame,
    country_codes: DataFrame,
    output_dir: str,
    report_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the audit lists that compare country statistics with the prediction folders."""
    audit = pin(audit_coverage(stats, folder_entries, country_codes))
    write_lists(
        audit, "country", output_dir, resolve_list_file_names(AUDIT_LISTS, report_names)
    )
    return audit


def audit_stats_file(
    stats_path: str,
    folder_entries: DataFrame,
    country_codes: DataFrame,
    output_dir: str,
    *,
    country_column: str = "country",
    total_column: str = "total_road_length",
    report_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``report_audit`` on a statistics CSV file."""
    stats = read_country_totals(
        folder_entries.sparkSession, stats_path, country_column, total_column
    )
    return report_audit(stats, folder_entries, country_codes, output_dir, report_names)


def write_prediction_tree(predictions: DataFrame, table_path: str) -> DataFrame:
    """Write predictions partitioned by ``continent`` and ``country``, as the audit expects."""
    table = Table(
        predictions.sparkSession, table_path, partition_by=["continent", "country"]
    )
    return table.replace(predictions.withColumn("country", F.upper("country")))
