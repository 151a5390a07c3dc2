"""Filter, deduplicate and reshape model predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarline.functions.ids import country_tokens, prediction_number
from tarline.functions.measures import nan_to_null
from tarline.functions.names import DEFAULT_NAMING, NamingConvention, matches_glob
from tarline.operators.scale import first_per_group
from tarline.schemas import PREDICTIONS

# Order a road's records by delivery time, breaking ties on the other columns in schema order.
RECENCY_COLUMNS = (
    "delivered_at",
    *(name for name in PREDICTIONS.names if name != "delivered_at"),
)


def filter_by_source_file(predictions: DataFrame, glob: str) -> DataFrame:
    """Return rows whose ``source_file`` matches the glob pattern."""
    return predictions.filter(matches_glob(F.col("source_file"), glob))


def current(
    predictions: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return rows from the current model."""
    return filter_by_source_file(predictions, naming.current_predictions)


def filter_delivered(
    predictions: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return rows from all model runs, excluding backups and incomplete uploads."""
    return filter_by_source_file(predictions, naming.all_predictions)


def filter_previous_runs(
    predictions: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return rows from model runs before the current one."""
    is_current = matches_glob(F.col("source_file"), naming.current_predictions)
    return filter_delivered(predictions, naming).filter(~is_current)


def split_off_last_delivery(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split predictions into (earlier deliveries, latest delivery)."""
    (max_delivered_at,) = predictions.agg(F.max("delivered_at").cast("string")).first()
    is_latest = F.col("delivered_at") == F.lit(max_delivered_at).cast("timestamp_ntz")
    return predictions.filter(~is_latest), predictions.filter(is_latest)


def filter_by_countries(predictions: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Return rows that match any of the given upper-case alpha-3 country codes."""
    return predictions.filter(
        F.arrays_overlap(
            country_tokens(F.col("country_iso_a3")), F.lit(list(countries))
        )
    )


def latest(
    predictions: DataFrame, columns: Sequence[str] = tuple(PREDICTIONS.names)
) -> DataFrame:
    """Return ``columns`` from the latest record for each non-null ``osm_id``.

    Tie-breakers after the last requested column cannot change the result, so those columns,
    notably the large geometry column, are neither read nor shuffled.
    """
    sort_columns = RECENCY_COLUMNS[
        : max(RECENCY_COLUMNS.index(name) for name in columns) + 1
    ]
    sort_order = [F.desc(name) for name in sort_columns if name != "osm_id"]
    predictions_with_id = predictions.filter(F.col("osm_id").isNotNull())
    return first_per_group(predictions_with_id, ["osm_id"], sort_order).select(*columns)


def fingerprint() -> Column:
    """Return a 32-byte SHA-256 row hash over all prediction columns."""
    # Adding zero normalizes -0.0 to 0.0, so that equal values have the same hash.
    values = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in PREDICTIONS
    ]
    row_json = F.to_json(
        F.struct(*values), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return F.unhex(F.sha2(row_json, 256))


def published_columns() -> list[Column]:
    """Return the prediction columns aliased to their output names, with a numeric id."""
    return [
        F.col("continent"),
        F.col("country").alias("country_iso_a2"),
        F.col("country_iso_a3"),
        F.col("urban"),
        F.col("urban_area"),
        prediction_number(F.col("osm_id")).alias("osm_id"),
        F.col("osm_tags_highway"),
        F.col("osm_tags_surface"),
        F.col("osm_surface_class"),
        F.col("osm_surface"),
        F.col("pred_class"),
        F.col("pred_label"),
        F.col("combined_surface_osm_priority"),
        F.col("combined_surface_dl_priority").alias("combined_surface_DL_priority"),
        F.col("changeset_timestamp").alias("osm_changeset_timestamp"),
        F.col("mean_timestamp").alias("DL_mean_timestamp"),
        nan_to_null("length").alias("osm_length"),
        nan_to_null("predicted_length").alias("predicted_length"),
        F.col("n_of_predictions_used"),
    ]


def explode_by_country(
    predictions: DataFrame, *, keep_stateless: bool = False
) -> DataFrame:
    """Return one row per prediction and ``export_country``; border roads produce multiple rows.

    If ``keep_stateless`` is set, predictions without a country are kept with a null country.
    """
    explode = F.explode_outer if keep_stateless else F.explode
    country = explode(country_tokens(F.col("country_iso_a3"))).alias("export_country")
    return predictions.select(country, *published_columns())


def distinct_raw_country_codes(predictions: DataFrame) -> DataFrame:
    """Return the distinct raw ``country_iso_a3`` values, including null."""
    return predictions.select("country_iso_a3").distinct()


def distinct_export_countries(predictions: DataFrame) -> DataFrame:
    """Return each distinct ``export_country`` with at least one prediction."""
    country = F.explode(country_tokens(F.col("country_iso_a3"))).alias("export_country")
    return distinct_raw_country_codes(predictions).select(country).distinct()
