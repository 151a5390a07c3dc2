"""Audit country coverage across exports, predictions and statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.ids import country_tokens
from tarline.functions.measures import total
from tarline.operators.predictions import (
    distinct_raw_country_codes,
    distinct_export_countries,
)

MERGE_LISTS = ("in_both", "export_only", "prediction_only")
AUDIT_LISTS = (
    "without_predictions",
    "wo_info",
    "with_predictions_wo_info",
    "without_alpha3",
)


def flag_predicted(countries: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add a ``has_predictions`` flag by ``export_country``, whether or not any road id matches."""
    predicted_countries = distinct_export_countries(predictions).withColumn(
        "has_predictions", F.lit(True)
    )
    return countries.join(predicted_countries, "export_country", "left").fillna(
        {"has_predictions": False}
    )


def compute_merge_coverage(
    export_countries: DataFrame, predictions: DataFrame, *, normalize: bool = False
) -> DataFrame:
    """Return the three ``MERGE_LISTS`` as rows of ``list_name`` and ``country_iso_a3``.

    ``prediction_only`` lists raw codes, so it also includes variants such as ``ken`` and
    ``KEN,TZA`` for countries that are in both. With ``normalize``, it compares individual codes.
    """
    code = F.col("country_iso_a3")
    code_variants = F.array_append(F.coalesce(country_tokens(code), F.array()), code)
    # Emit one row for the raw value and one for each individual code it contains.
    predicted = (
        distinct_raw_country_codes(predictions)
        .select(code.alias("raw"), F.explode(code_variants).alias("value"))
        .select(
            "value",
            F.col("value").eqNullSafe(F.col("raw")).alias("is_raw"),
            F.col("value").rlike(r"\A[A-Z]+\z").alias("is_single"),
        )
    )
    exported = export_countries.select(
        F.col("export_country").alias("value"), F.lit(True).alias("is_exported")
    )
    is_raw, is_single, is_exported = (
        F.count_if(flag) > 0 for flag in ("is_raw", "is_single", "is_exported")
    )
    in_both = is_exported & is_single
    memberships = F.array(
        F.when(in_both, "in_both"),
        F.when(is_exported & ~in_both, "export_only"),
        F.when((is_single if normalize else is_raw) & ~in_both, "prediction_only"),
    )
    lists_by_code = (
        predicted.unionByName(exported, allowMissingColumns=True)
        .groupBy("value")
        .agg(memberships.alias("lists"))
    )
    return lists_by_code.select(
        F.explode(F.array_compact("lists")).alias("list_name"),
        F.col("value").alias("country_iso_a3"),
    )


def _path_depth() -> Column:
    return F.size(F.split("entry_path", "/"))


def _folder_code() -> Column:
    return F.substring_index(F.get(F.split("entry_path", "/"), 1), "=", -1)


def list_country_folders(entries: DataFrame) -> DataFrame:
    """Return a prediction tree's second-level folders with the ``code`` parsed from each name."""
    folders = entries.filter(F.col("is_dir") & (_path_depth() == 2))
    return folders.select("entry_path", _folder_code().alias("code"))


def with_alpha3(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add the lowercase ``alpha3`` for a case-insensitive alpha-2 ``code``, or null if unknown."""
    code_lookup = country_codes.select("alpha2", F.lower("alpha3").alias("alpha3"))
    return df.join(code_lookup, F.upper("code") == F.col("alpha2"), "left").drop(
        "alpha2"
    )


def flag_covered(
    stats: DataFrame, entries: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Add a ``covered`` flag for whether each alpha-3 ``country`` has a prediction folder."""
    covered_codes = (
        with_alpha3(list_country_folders(entries), country_codes)
        .select("alpha3")
        .distinct()
    )
    joined = stats.join(covered_codes, F.lower("country") == F.col("alpha3"), "left")
    return joined.withColumn("covered", F.col("alpha3").isNotNull()).drop("alpha3")


def audit_coverage(
    stats: DataFrame, entries: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Return the four ``AUDIT_LISTS`` as rows of ``list_name`` and ``country``.

    - ``without_predictions``: countries in the statistics that have no prediction folder.
    - ``wo_info``: countries with exactly zero kilometres, excluding null totals.
    - ``with_predictions_wo_info``: ``wo_info`` countries with a folder, indicating a failed join.
    - ``without_alpha3``: folder codes that do not match an ISO country.
    """
    is_covered = F.col("covered")
    has_zero_length = F.col("total_road_length") == 0
    memberships = F.array(
        F.when(~is_covered, "without_predictions"),
        F.when(has_zero_length, "wo_info"),
        F.when(has_zero_length & is_covered, "with_predictions_wo_info"),
    )
    findings = flag_covered(stats, entries, country_codes).select(
        F.explode(F.array_compact(memberships)).alias("list_name"), "country"
    )
    unmatched_folders = with_alpha3(
        list_country_folders(entries), country_codes
    ).filter(F.col("alpha3").isNull())
    return findings.distinct().union(
        unmatched_folders.select(F.lit("without_alpha3"), F.lower("code"))
    )


def reconcile_folders(
    entries: DataFrame, predictions: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Count folders, the files directly in them, and prediction rows per uppercase ``code``."""
    files = entries.filter(~F.col("is_dir") & (_path_depth() == 3))
    parent_path = F.substring_index("entry_path", "/", 2).alias("entry_path")
    file_counts = files.groupBy(parent_path).agg(F.count("*").alias("files"))
    folders = list_country_folders(entries).join(file_counts, "entry_path", "left")
    row_counts = predictions.groupBy(F.col("country").alias("code")).agg(
        F.count("*").alias("rows")
    )
    combined = folders.unionByName(
        row_counts.filter(F.col("code").isNotNull()), allowMissingColumns=True
    )
    counts = combined.groupBy(F.upper("code").alias("code")).agg(
        F.count("entry_path").alias("folders"),
        total("files").alias("files"),
        total("rows").alias("prediction_rows"),
    )
    return with_alpha3(counts, country_codes).select(
        "code", "alpha3", "folders", "files", "prediction_rows"
    )
