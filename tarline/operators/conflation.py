"""Transfer predictions to export roads that were split, merged or redrawn."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.surface import PAVED, UNPAVED
from tarline.operators.arcs import (
    AXES,
    ARC_COLUMNS,
    CUBE_COLUMNS,
    split_into_arcs,
    cut,
    assign_grid_cubes,
)
from tarline.operators.matching import candidate_predictions, unmatched_roads
from tarline.operators.scale import (
    prefilter_by_keys,
    number_rows,
    materialize_join_side,
    repartition_if_small,
)
from tarline.reporting import warn_about_rows
from tarline.runtime import materialize

# Lines are stored, shuffled and joined as coarse arcs (legs). Only nearby, roughly parallel pairs
# are split into finer arcs (stretches).
_LEG_M = 500.0
_TILE_M = 4000.0
_CELL_M = 1000.0
_CUBE_KEY = ["export_country", *CUBE_COLUMNS]
# Margins for the earth's curvature. Stretches deviate from their leg by far less than this.
_BEND_M, _BEND_COSINE = 0.5, 0.001
# Target number of predicted legs per shard when salting a skewed cell.
SHARD_ROWS = 1000
_LEGS_PER_TASK = 250_000
_PLACES = 2**42


@dataclass(frozen=True)
class ShapeTolerance:
    """Tolerances for matching lines, and the minimum road coverage to inherit a prediction."""

    offset_m: float = 15.0
    angle_degrees: float = 30.0
    stretch_m: float = 30.0
    covered_share: float = 0.5


def _prune_distant_legs(
    legs: DataFrame, reference_legs: DataFrame, offset_m: float
) -> DataFrame:
    """Drop legs in tiles far from all ``reference_legs``, if this is possible without a shuffle."""
    tiles = (
        assign_grid_cubes(reference_legs, _TILE_M, _LEG_M + offset_m)
        .select(_CUBE_KEY)
        .distinct()
    )
    return prefilter_by_keys(assign_grid_cubes(legs, _TILE_M), materialize(tiles)).drop(
        *CUBE_COLUMNS
    )


def conflate_by_shape(
    roads: DataFrame,
    predictions: DataFrame,
    tolerance: ShapeTolerance = ShapeTolerance(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Transfer predictions to unmatched roads whose geometry follows predicted lines.

    Roads are split into short stretches, each matched to the nearest roughly parallel predicted
    stretch. Ties at millimetre precision go to the latest delivery. Matching is therefore
    independent of either side's endpoints and vertices. Roads without a usable line are reported.

    Returns one row per road that meets the coverage threshold. ``matched_osm_id`` is the prediction
    with the most coverage, ``predictions`` counts all contributing predictions, and ``pred_class``
    is the majority class by length.
    """
    unmatched = unmatched_roads(roads, predictions)
    unmatched = materialize(
        unmatched.select("export_country", "feature_id", "geometry")
    )
    road_legs = cut(split_into_arcs(repartition_if_small(unmatched)), _LEG_M)
    road_legs = materialize(
        road_legs.withColumn("leg", F.monotonically_increasing_id())
    )
    roads_without_lines = unmatched.drop("geometry").join(
        road_legs, "feature_id", "left_anti"
    )
    warn_about_rows(roads_without_lines, "Roads without a line to compare")

    latest_first = [F.desc("delivered_at"), "osm_id", F.desc("pred_class")]
    ranked_predictions = number_rows(
        candidate_predictions(predictions), [], latest_first
    )
    predicted_legs = cut(
        split_into_arcs(
            repartition_if_small(
                ranked_predictions.select("export_country", "place", "geometry")
            )
        ),
        _LEG_M,
    )
    predicted_legs = materialize(
        _prune_distant_legs(predicted_legs, road_legs, tolerance.offset_m)
    )
    matches = _find_nearest_parallel(
        _join_sharded_legs(road_legs, predicted_legs, tolerance, shard_rows), tolerance
    )
    coverage = _aggregate_coverage(
        matches, ranked_predictions.select("place", "osm_id", "pred_class")
    )

    lengths = road_legs.groupBy("feature_id", "export_country").agg(
        F.sum("metres").alias("road_m")
    )
    covered_share = F.least(
        F.round(F.col("covered_m") / F.col("road_m"), 6), F.lit(1.0)
    )
    return (
        lengths.join(coverage, "feature_id")
        .filter(covered_share >= tolerance.covered_share)
        .select(
            "feature_id",
            "export_country",
            "matched_osm_id",
            "predictions",
            "pred_class",
            "road_m",
            covered_share.alias("covered_share"),
            "mean_offset_m",
        )
    )


def _find_skewed_cells(predicted_legs: DataFrame, shard_rows: int) -> DataFrame:
    """Return cells with over ``shard_rows`` legs and the ``shards`` their distinct arcs require."""
    cell_counts = predicted_legs.groupBy(_CUBE_KEY).count()
    skewed_cells = materialize_join_side(
        cell_counts.filter(F.col("count") > shard_rows).select(_CUBE_KEY)
    )
    num_shards = F.ceil(F.count_distinct(F.xxhash64(*ARC_COLUMNS)) / shard_rows).alias(
        "shards"
    )
    return materialize_join_side(
        predicted_legs.join(skewed_cells, _CUBE_KEY).groupBy(_CUBE_KEY).agg(num_shards)
    )


def _join_sharded_legs(
    road_legs: DataFrame,
    predicted_legs: DataFrame,
    tolerance: ShapeTolerance,
    shard_rows: int,
) -> DataFrame:
    """Join road legs to nearby predicted legs (``other_*`` columns), salting skewed cells.

    Identical predicted legs are deduplicated to the lowest ``place``, which always wins the tie.
    """
    parallelism = road_legs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(predicted_legs.count() / _LEGS_PER_TASK)
    )
    join_keys = [*_CUBE_KEY, "shard"]
    predicted_legs = assign_grid_cubes(predicted_legs, _CELL_M)
    skewed_cells = _find_skewed_cells(predicted_legs, shard_rows)
    num_shards = F.coalesce("shards", F.lit(1))

    def salt_and_repartition(df: DataFrame, shard: Column) -> DataFrame:
        salted = df.join(skewed_cells, _CUBE_KEY, "left").withColumn("shard", shard)
        return salted.drop("shards").repartition(num_partitions, *join_keys)

    buffer_m = (F.col("metres") + _LEG_M) / 2 + tolerance.offset_m + _BEND_M
    probe_side = salt_and_repartition(
        assign_grid_cubes(road_legs, _CELL_M, buffer_m),
        F.explode(F.sequence(F.lit(0), num_shards - 1)),
    )
    build_side = (
        salt_and_repartition(
            predicted_legs, F.pmod(F.xxhash64(*ARC_COLUMNS), num_shards)
        )
        .groupBy(*join_keys, *ARC_COLUMNS)
        .agg(F.min("place").alias("place"))
        .select(
            *join_keys,
            "place",
            *[F.col(name).alias(f"other_{name}") for name in ARC_COLUMNS],
        )
    )
    return probe_side.join(build_side.hint("shuffle_hash"), join_keys).drop(*join_keys)


def _dot(left: list[Column], right: list[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right))


def _swap_pair_sides(pairs: DataFrame) -> DataFrame:
    """Swap each arc column with its ``other_*`` counterpart."""
    return pairs.withColumns(
        {name: F.col(f"other_{name}") for name in ARC_COLUMNS}
        | {f"other_{name}": F.col(name) for name in ARC_COLUMNS}
    )


def _find_nearest_parallel(pairs: DataFrame, tolerance: ShapeTolerance) -> DataFrame:
    """Find the nearest predicted stretch within the tolerance for each road stretch.

    Leg pairs are split into stretches in the same task that compares them.
    """
    displacement = [F.col(axis) - F.col(f"other_{axis}") for axis in AXES]
    other_direction = [F.col(f"other_u{axis}") for axis in AXES]
    projection = F.abs(_dot(displacement, other_direction))
    clamped = F.least(projection, F.col("other_metres") / 2)
    offset = F.sqrt(
        F.greatest(
            _dot(displacement, displacement) - clamped * (2 * projection - clamped),
            F.lit(0.0),
        )
    )
    cosine = F.abs(_dot([F.col(f"u{axis}") for axis in AXES], other_direction))
    min_cosine = math.cos(math.radians(tolerance.angle_degrees))

    buffer_m = tolerance.offset_m + _BEND_M
    candidate_pairs = pairs.filter(
        (cosine >= min_cosine - _BEND_COSINE)
        & (offset <= F.col("metres") / 2 + buffer_m)
    )
    stretches = cut(candidate_pairs, tolerance.stretch_m, numbered=True).filter(
        offset <= buffer_m
    )
    stretch_pairs = cut(
        _swap_pair_sides(stretches.withColumnRenamed("part", "stretch")),
        tolerance.stretch_m,
    )
    matches = _swap_pair_sides(stretch_pairs).filter(
        (cosine >= min_cosine) & (offset <= tolerance.offset_m)
    )

    # Pack offset and place into one long so each task can partially aggregate pairs as it emits them.
    rank = F.rint(offset * 1000).cast("long") * _PLACES + F.col("place")
    best_matches = matches.groupBy("feature_id", "leg", "stretch", "metres").agg(
        F.min(rank).alias("rank")
    )
    unpacked_cols = {
        "place": F.col("rank") % _PLACES,
        "offset": F.floor(F.col("rank") / _PLACES) / 1000,
    }
    return best_matches.withColumns(unpacked_cols)


def _aggregate_coverage(matches: DataFrame, ranked_predictions: DataFrame) -> DataFrame:
    # Integer millimetre sums are order-independent, which keeps tie-breaking deterministic.
    millimetres = F.ceil(F.col("metres") * 1000)
    per_prediction = (
        matches.join(ranked_predictions, "place")
        .groupBy("feature_id", "osm_id")
        .agg(
            F.sum("metres").alias("metres"),
            F.sum(millimetres).alias("millimetres"),
            F.sum(
                F.when(F.col("pred_class") == PAVED, millimetres).when(
                    F.col("pred_class") == UNPAVED, -millimetres
                )
            ).alias("paved_lead"),
            F.sum(F.col("offset") * F.col("metres")).alias("area"),
        )
    )
    return per_prediction.groupBy("feature_id").agg(
        F.min(F.struct(-F.col("millimetres"), "osm_id"))["osm_id"].alias(
            "matched_osm_id"
        ),
        F.count("*").alias("predictions"),
        F.when(F.sum("paved_lead") > 0, PAVED)
        .when(F.sum("paved_lead") <= 0, UNPAVED)
        .alias("pred_class"),
        F.sum("metres").alias("covered_m"),
        (F.sum("area") / F.sum("metres")).alias("mean_offset_m"),
    )
