"""Infer surfaces for unlabelled roads by label propagation from adjacent roads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.functions.surface import PAVED, UNPAVED, is_classified
from tarline.graph.blocks import build_junction_links
from tarline.graph.paths import FEWEST_HOPS, shortest_routes
from tarline.graph.sums import resolve_sums
from tarline.operators.network import RoadNetwork, has_label
from tarline.runtime import materialize

# At junctions above this degree, votes are pre-aggregated by group instead of joined pairwise.
HUB_DEGREE_THRESHOLD = 16


def propagate_surface(
    network: RoadNetwork, hub_degree_threshold: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Propagate labels in rounds, by majority vote of each road's previously labelled neighbours.

    Each neighbour votes once and ties resolve to unpaved. A road's round (``wave``) is its hop
    count from the nearest labelled road, so all rounds are computed up front and the votes are
    then resolved together.
    """
    is_labelled = is_classified(F.col("label"))
    links = materialize(build_junction_links(network.vertices))
    sources = links.filter(is_labelled).withColumn("search", F.lit(FEWEST_HOPS))
    hops = shortest_routes(links.filter(~is_labelled), sources, network.blocks).select(
        "road", "hops"
    )
    round_number = F.when(is_labelled, 0).otherwise(F.col("hops"))

    reachable_links = (
        links.join(hops, "road", "left")
        .withColumn("wave", round_number)
        .filter(F.col("wave").isNotNull())
    )
    vote_terms = materialize(
        _build_vote_terms(
            reachable_links.withColumn(
                "is_busy", F.col("degree") > hub_degree_threshold
            )
        )
    )
    resolved_votes = resolve_sums(
        vote_terms, network.blocks, network.block_rows, _majority_vote
    ).toDF("road", "vote")
    label = (
        F.when(is_labelled, F.col("label"))
        .when(F.col("vote") > 0, PAVED)
        .when(F.col("vote") < 0, UNPAVED)
    )
    roads = network.roads.join(hops, "road", "left").join(
        resolved_votes, "road", "left"
    )
    return roads.select(
        "osm_id", label.alias("surface_label"), round_number.alias("filled_in_round")
    )


def _majority_vote(nodes: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return +1 (paved) or -1 (unpaved) for roads, and the raw sum for groups (negative ids)."""
    return np.where(nodes < 0, votes, np.where(votes > 0, 1.0, -1.0))


def _build_vote_groups(road_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sum terms of each aggregate node and the aggregates each ``bloc`` receives.

    An aggregate node sums the road groups of one round at one hub, excluding those already counted
    at the receiver's higher-degree hubs. Receivers with the same higher-degree hubs share the
    node, so the highest-degree junction is summed only once.
    """
    group_hubs = road_groups.select("*", F.posexplode("hubs").alias("rank", "junction"))
    aggregate_keys = ["wave", "junction", "busier"]
    receivers = group_hubs.withColumns(
        {"wave": F.col("wave") - 1, "busier": F.slice("hubs", 1, "rank")}
    ).select(*aggregate_keys, "bloc")
    # Use even negative ids, since road groups use the odd ones.
    aggregate_id = -2 - 2 * F.monotonically_increasing_id()
    aggregate_nodes = materialize(
        receivers.select(aggregate_keys).distinct().withColumn("node", aggregate_id)
    )
    members = aggregate_nodes.join(group_hubs, ["wave", "junction"]).filter(
        ~F.arrays_overlap("busier", "hubs")
    )
    terms = materialize(members.select("block", "node", F.col("bloc").alias("source")))
    group_sources = receivers.join(
        aggregate_nodes.join(terms, "node", "left_semi"), aggregate_keys
    )
    return terms, group_sources.select("bloc", F.col("node").alias("source"))


def _build_vote_terms(links: DataFrame) -> DataFrame:
    """Build the terms that sum each road's votes from its neighbours in the previous round.

    A road's high-degree junctions are its hubs, and roads with the same round and hubs form a
    group (``bloc``). A road receives aggregated votes at each of its hubs and direct votes from
    its remaining neighbours.
    """
    hubs_by_degree_desc = F.sort_array(
        F.collect_set(F.struct("degree", "junction")), asc=False
    )
    road_hubs = (
        links.filter("is_busy")
        .groupBy("road", "block", "wave")
        .agg(hubs_by_degree_desc["junction"].alias("hubs"))
    )
    road_groups = materialize(
        road_hubs.groupBy("wave", "hubs").agg(
            (-1 - 2 * F.min("road")).alias("bloc"), F.min("block").alias("block")
        )
    )
    memberships = road_hubs.join(road_groups, ["wave", "hubs"]).select(
        "road", "hubs", "bloc"
    )
    vote_columns = {
        "source": F.when(F.col("wave") > 0, F.col("road")),
        "amount": F.when(has_label(PAVED), 1.0).when(has_label(UNPAVED), -1.0),
    }
    vote_links = materialize(
        links.join(memberships, "road", "left").withColumns(vote_columns)
    )
    join_keys = ["junction", "wave"]
    receivers = vote_links.filter(F.col("wave") > 0).select(
        "junction",
        (F.col("wave") - 1).alias("wave"),
        "block",
        F.col("road").alias("node"),
        F.col("hubs").alias("own_hubs"),
    )
    senders = vote_links.filter(~F.col("is_busy")).select(
        *join_keys, "road", "hubs", *vote_columns
    )
    shares_hub = F.arrays_overlap("own_hubs", "hubs").eqNullSafe(True)
    direct_terms = (
        receivers.join(senders, join_keys)
        .filter(~shares_hub)
        .select("block", "node", "road", *vote_columns)
    )

    hub_links = vote_links.filter("is_busy")
    group_terms = hub_links.select(
        "block", F.col("bloc").alias("node"), "road", *vote_columns
    )
    aggregate_terms, group_sources = _build_vote_groups(road_groups)
    hub_receivers = hub_links.select(
        "bloc", "block", F.col("road").alias("node")
    ).distinct()
    return (
        direct_terms.union(group_terms)
        .distinct()
        .drop("road")
        .unionByName(aggregate_terms, allowMissingColumns=True)
        .unionByName(
            hub_receivers.join(group_sources, "bloc").drop("bloc"),
            allowMissingColumns=True,
        )
    )
