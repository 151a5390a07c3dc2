"""MLlib models trained on roads with a known OSM surface class.

Roads whose id ends in 0 or 5 are held out as a test set, which keeps the train/test split stable
across deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions.measures import is_finite
from tarline.functions.surface import PAVED, UNPAVED, is_classified, model_first_label
from tarline.operators.predictions import latest
from tarline.operators.summaries import town_roads
from tarline.runtime import materialize

# OSM tags, excluding surface itself, whose value or presence indicates how a road is built.
VALUE_TAGS = (
    "highway",
    "smoothness",
    "tracktype",
    "lanes",
    "lit",
    "maxspeed",
    "oneway",
)
PRESENCE_TAGS = ("name", "lanes", "maxspeed", "width", "bridge")

HASHED_FEATURES = 2**14
TOWN_SHARE_FEATURES = ("paved_share", "mapped_share", "seen_share")


def _dataset_split() -> Column:
    is_holdout = F.col("osm_id").endswith("0") | F.col("osm_id").endswith("5")
    return (
        F.when(~is_classified(F.col("osm_surface_class")), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _feature_cross(*values: Column | str) -> Column:
    """Combine values into one categorical feature, treating null as its own category."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.concat_ws(
        "|", *[F.coalesce(column.cast("string"), F.lit("?")) for column in columns]
    )


def _log_ratio(value: Column, baseline: float) -> Column:
    return F.when(is_finite(value) & (value > 0), F.log(value / baseline)).otherwise(
        0.0
    )


def _fit_and_predict(
    roads: DataFrame,
    passthrough_columns: list[str],
    target: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a logistic regression on the training split and score every road.

    Returns ``passthrough_columns``, the split (``role``) and the probability ``p`` of ``target``.
    """
    split = _dataset_split()
    examples = materialize(
        roads.select(
            *passthrough_columns,
            split.alias("role"),
            F.when(split == "train", target.cast("double")).alias("label"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    train = examples.filter(F.col("role") == "train")
    train_count, positive_rate = train.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        return examples.select(
            *passthrough_columns,
            "role",
            F.lit(0.5 if positive_rate is None else positive_rate).alias("p"),
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    # L2 regularization acts as a fixed prior on the unstandardized weights: it shrinks rare
    # categories and has less effect as the training set grows.
    regression = LogisticRegression(
        regParam=2 / train_count, standardization=False, maxIter=30, tol=1e-4
    )
    scored = regression.fit(hasher.transform(train)).transform(
        hasher.transform(examples)
    )
    return scored.select(
        *passthrough_columns, "role", vector_to_array("probability")[1].alias("p")
    )


def classify_surfaces(predictions: DataFrame, elements: DataFrame) -> DataFrame:
    """Predict ``p_paved`` for each road from its location, type, length and other OSM tags."""
    roads = latest(
        predictions,
        [
            "osm_id",
            "country",
            "urban",
            "osm_tags_highway",
            "osm_surface_class",
            "length",
        ],
    )
    tags = elements.groupBy("osm_id").agg(
        *[
            F.min(F.try_element_at("tags", F.lit(tag))).alias(tag)
            for tag in dict.fromkeys(VALUE_TAGS + PRESENCE_TAGS)
        ]
    )
    features = {
        "in_country": _feature_cross("country"),
        "setting": _feature_cross("urban"),
        "road_type": _feature_cross(F.coalesce("osm_tags_highway", "highway")),
        "log_length": _log_ratio(F.col("length"), 250),
        **{f"tag_{tag}": _feature_cross(tag) for tag in VALUE_TAGS if tag != "highway"},
        **{
            f"has_{tag}": F.col(tag).isNotNull().cast("double") for tag in PRESENCE_TAGS
        },
    }
    scored = _fit_and_predict(
        roads.join(tags, "osm_id", "left"),
        ["osm_id"],
        F.col("osm_surface_class") == PAVED,
        features,
    )
    predicted_class = F.when(F.col("p") >= 0.5, PAVED).otherwise(UNPAVED)
    return scored.select(
        "osm_id", "role", F.col("p").alias("p_paved"), predicted_class.alias("guess")
    )


def prediction_reliability(predictions: DataFrame) -> DataFrame:
    """Estimate the probability ``p_agree`` that each prediction matches the OSM surface class.

    Features capture imagery coverage and how typical the predicted class is for similar roads.
    """
    road_columns = [
        "osm_id",
        "country",
        "urban",
        "osm_tags_highway",
        "osm_surface_class",
        "length",
    ]
    model_columns = ["pred_class", "predicted_length", "n_of_predictions_used"]
    roads = latest(predictions, road_columns + model_columns).filter(
        is_classified(F.col("pred_class"))
    )
    coverage = F.try_divide("predicted_length", "length")
    features = {
        "answer_in_setting": _feature_cross("pred_class", "urban"),
        "answer_for_type": _feature_cross("pred_class", "osm_tags_highway"),
        "answer_in_country": _feature_cross("pred_class", "country"),
        "log_images": _log_ratio(F.col("n_of_predictions_used").cast("double"), 4),
        "seen_share": F.when(coverage.between(0, 1), coverage - 0.5).otherwise(0.0),
    }
    matches_osm = F.col("pred_class") == F.col("osm_surface_class")
    return _fit_and_predict(
        roads, ["osm_id", "pred_class"], matches_osm, features
    ).withColumnRenamed("p", "p_agree")


def cluster_towns(predictions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster towns with k-means on their shares of paved, tagged and imaged roads."""
    conditions = (
        model_first_label() == PAVED,
        F.col("osm_tags_surface").isNotNull(),
        F.col("pred_class").isNotNull(),
    )
    roads = town_roads(
        predictions, ["osm_tags_surface", "osm_surface_class", "pred_class"]
    )
    towns = materialize(
        roads.groupBy("country", "urban_area").agg(
            F.count("*").alias("roads"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in zip(TOWN_SHARE_FEATURES, conditions)
            ],
        )
    )
    if len(towns.select(*TOWN_SHARE_FEATURES).distinct().take(2)) < 2:
        return towns.withColumn("cluster", F.lit(0))
    town_features = VectorAssembler(
        inputCols=list(TOWN_SHARE_FEATURES), outputCol="features"
    ).transform(towns)
    model = KMeans(
        k=num_clusters, seed=0, maxIter=20, tol=1e-3, predictionCol="cluster"
    ).fit(town_features)
    return model.transform(town_features).drop("features")
