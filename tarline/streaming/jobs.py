"""Streaming jobs whose results are independent of arrival order and batch size.

No job uses a watermark: deliveries are resent and imagery arrives years late, and none of that
data may be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarline.functions.ids import country_tokens
from tarline.functions.measures import km
from tarline.functions.names import DEFAULT_NAMING, NamingConvention
from tarline.functions.surface import PAVED
from tarline.functions.times import month_start
from tarline.operators.catalog import get_latest_resources
from tarline.operators.enrich import (
    ROAD_KEY,
    prepare_predictions_for_join,
    with_road_join_key,
    resolve_surfaces,
)
from tarline.operators.exports import extract_file_countries
from tarline.operators.predictions import current, filter_delivered, fingerprint, latest
from tarline.operators.scale import (
    first_per_group,
    find_hot_keys,
    left_join_with_hot_keys,
    prefilter_by_keys,
    pin,
)
from tarline.operators.stats import length_metrics, sum_file_stats
from tarline.runtime import materialize, ship_package
from tarline.sources.folders import list_files
from tarline.sources.published import compute_file_metrics
from tarline.streaming.arrivals import read_file_stream
from tarline.streaming.tables import (
    start_append_stream,
    start_upsert_stream,
    start_overwrite_stream,
    state_on_disk,
)
from tarline.versions import Table

LATE_AFTER_DAYS = 90


def enrich_arrivals(
    exports: DataFrame,
    predictions: DataFrame,
    surface_classes: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of export roads and append it to a table partitioned by ``export_country``.

    All files with a country are included, since a stream cannot know which will be a country's
    first. Predictions are keyed and partitioned by country once, so each batch can prune to its own.
    """
    keyed_predictions = prepare_predictions_for_join(current(predictions, naming))
    partitioned_predictions = materialize(
        keyed_predictions, partition_by=["export_country"]
    )
    countries = pin(partitioned_predictions.select("export_country").distinct())
    hot_keys = find_hot_keys(partitioned_predictions, ROAD_KEY)

    def enrich_batch(batch: DataFrame) -> DataFrame:
        files = pin(extract_file_countries(batch, naming))
        roads = with_road_join_key(batch.join(files, "file_name"))
        batch_countries = [
            country
            for (country,) in files.select("export_country").distinct().collect()
        ]
        batch_predictions = partitioned_predictions.filter(
            F.col("export_country").isin(batch_countries)
        )
        joined = left_join_with_hot_keys(
            roads,
            prefilter_by_keys(batch_predictions, roads.select(ROAD_KEY)),
            ROAD_KEY,
            hot_keys,
        )
        return resolve_surfaces(joined, countries, surface_classes)

    return start_append_stream(
        exports,
        Table(exports.sparkSession, path, ["export_country"]),
        enrich_batch,
        interval,
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by fingerprint.

    Streaming has no map-side deduplication, so a frequently resent row would skew one state task.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"]
        yield batch.take(pc.index_in(fingerprints.unique(), fingerprints))


def track_country_totals(
    predictions: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each country's kilometres by stored label, deduplicating resent rows.

    The state store is on disk and holds row fingerprints rather than full rows.
    """
    rows = current(predictions, naming).select(
        fingerprint().alias("fingerprint"),
        "country_iso_a3",
        F.col("combined_surface_dl_priority").alias("combined_surface_DL_priority"),
        F.col("osm_tags_surface").alias("surface"),
        F.col("length").alias("osm_length"),
        "predicted_length",
    )
    ship_package(predictions.sparkSession)
    deduplicated = rows.mapInArrow(_drop_local_duplicates, rows.schema).dropDuplicates(
        ["fingerprint"]
    )
    country_rows = deduplicated.withColumn(
        "code", F.explode(country_tokens(F.col("country_iso_a3")))
    )
    totals = country_rows.groupBy(F.lower("code").alias("country")).agg(
        F.count("*").alias("prediction_rows"), *length_metrics()
    )
    with state_on_disk(predictions.sparkSession):
        return start_overwrite_stream(
            totals, Table(predictions.sparkSession, path), interval
        )


def track_newest_resources(
    catalog: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each country's latest export as catalog entries arrive."""
    latest_resources = get_latest_resources(catalog, naming).drop("first_seen")
    return start_overwrite_stream(
        latest_resources, Table(catalog.sparkSession, path), interval
    )


def track_latest_predictions(
    predictions: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest prediction for each road, ignoring older rows that arrive late."""
    table = Table(predictions.sparkSession, path)
    return start_upsert_stream(
        filter_delivered(predictions, naming), table, "osm_id", latest, interval
    )


def surface_totals(latest_predictions: DataFrame) -> DataFrame:
    """Aggregate the latest predictions into road counts and kilometres per country and class."""
    return latest_predictions.groupBy("country", "pred_class").agg(
        F.count("*").alias("roads"), km("length").alias("km")
    )


def track_imagery_months(
    predictions: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts per country and imagery month. Late rows update their capture month."""
    captured_at = F.col("mean_timestamp")
    is_late = F.col("delivered_at") > captured_at + F.make_dt_interval(
        F.lit(LATE_AFTER_DAYS)
    )
    timestamped = current(predictions, naming).filter(captured_at.isNotNull())
    monthly_totals = timestamped.groupBy(
        "country", month_start(captured_at).alias("month_start")
    ).agg(
        F.count("*").alias("prediction_rows"),
        F.count_if(F.col("pred_class") == PAVED).alias("paved_rows"),
        F.count_if(is_late).alias("late_rows"),
        km("predicted_length").alias("seen_km"),
    )
    return start_overwrite_stream(
        monthly_totals, Table(predictions.sparkSession, path), interval
    )


def track_published_files(
    files: DataFrame,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Append metrics for each published file as it lands, so that no file is read twice."""
    return start_append_stream(
        files,
        Table(files.sparkSession, path),
        lambda batch: compute_file_metrics(batch, naming),
        interval,
    )


def track_published_folder(
    spark: SparkSession,
    folder: str,
    path: str,
    naming: NamingConvention = DEFAULT_NAMING,
    interval: str | None = None,
) -> StreamingQuery:
    """Track a folder like ``track_published_files``, also listing it to pick up empty files."""
    table = Table(spark, path)

    def compute_batch_metrics(batch: DataFrame) -> DataFrame:
        empty_files = list_files(spark, folder).filter(F.col("size") == 0)
        if table.exists():
            empty_files = empty_files.join(table.read(), "file_name", "left_anti")
        return compute_file_metrics(batch.unionByName(empty_files), naming)

    return start_append_stream(
        read_file_stream(spark, folder), table, compute_batch_metrics, interval
    )


def published_totals(file_metrics: DataFrame) -> DataFrame:
    """Aggregate ``track_published_files`` output by country, deduplicating across file formats."""
    return sum_file_stats(
        first_per_group(file_metrics, ["country", "piece"], ["file_name"])
    )
