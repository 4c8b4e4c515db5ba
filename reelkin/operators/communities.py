"""Community detection: group densely linked titles for browsing by maximizing graph modularity.

This is a bulk-synchronous version of the Louvain method (Blondel et al., 2008). Nodes move to the neighboring community
with the highest gain, then each community is contracted into a node of a smaller graph. Modularity discounts edges to
high-degree nodes, so a hub title linked to everything does not collapse the catalog into a single community.

Node ids are title hashes, so each pass operates on fixed-width rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from reelkin.operators.graph import (
    Links,
    get_distinct_titles,
    build_directed_edges,
    relabel_endpoints,
)
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize

# Each pass skips one in this many nodes. Moving all nodes at once would make neighbors oscillate between communities.
_MOVE_SAMPLING_MODULUS = 4


def find_communities(
    pairs: DataFrame, resolution: float = 1.0, passes: int = 3, min_gain: float = 0.05
) -> DataFrame:
    """Return each title's ``community``, labeled by the title with the highest weighted degree, and ``community_size``.

    A higher ``resolution`` gives more, smaller communities. Each level runs ``passes`` passes, and the search stops at
    the first level that improves modularity by less than ``min_gain``. Isolated titles form singleton communities.
    """
    hashed = pairs.where("score > 0").selectExpr(
        "xxhash64(title_i) AS title_i", "xxhash64(title_j) AS title_j", "score"
    )
    edges = materialize(build_directed_edges(hashed))
    nodes = _compute_node_strengths(edges)
    members = get_distinct_titles(pairs).withColumn("node", xxhash64("title"))
    members = materialize(members.join(nodes.drop("inside"), "node", "left"))
    total_strength = nodes.agg(F.sum("strength")).first()[0]
    modularity = _compute_modularity(nodes, resolution)
    while total_strength:
        assignments = _run_local_moves(
            edges, nodes, resolution / total_strength, passes
        )
        contracted = relabel_endpoints(
            edges, assignments, ("node", "neighbor")
        ).groupBy("node", "neighbor")
        edges = materialize(contracted.agg(F.sum("score").alias("score")))
        nodes = _compute_node_strengths(edges)
        gain = _compute_modularity(nodes, resolution) - modularity
        if gain > 0:
            reassigned = join_spread(
                members, assignments.toDF("node", "community"), ["node"], "left"
            )
            members = reassigned.selectExpr(
                "title", "strength", "coalesce(community, node) AS node"
            )
            modularity += gain
        if gain < min_gain:
            break
    members = materialize(members)
    communities = members.groupBy("node").agg(
        expr("min(struct(-strength, title)).title AS community"),
        count("*").alias("community_size"),
    )
    return join_spread(members, communities, ["node"]).select(
        "title", "community", "community_size"
    )


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    """Compute each node's weighted degree (``strength``) and its self-loop weight from contraction (``inside``)."""
    self_loop_weight = expr("sum(if(node = neighbor, score, 0)) AS inside")
    return materialize(
        edges.groupBy("node").agg(F.sum("score").alias("strength"), self_loop_weight)
    )


def _compute_modularity(nodes: DataFrame, resolution: float) -> float | None:
    expected_weight = f"{resolution} * sum(strength * strength) / sum(strength)"
    return nodes.selectExpr(
        f"(sum(inside) - {expected_weight}) / sum(strength)"
    ).first()[0]


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, penalty: float, passes: int
) -> DataFrame:
    """Initialize each node's ``community`` from its best neighbor, then refine the assignments ``passes`` times."""
    edges_with_strength = join_spread(
        edges.where("node <> neighbor"),
        nodes.selectExpr("node AS neighbor", "strength"),
        ["neighbor"],
    )
    with Links(edges_with_strength) as links:
        singletons = nodes.selectExpr(
            "node", "strength", "node AS community", "strength AS volume"
        )
        assignments = _init_communities(
            _assign_best_communities(links, singletons, penalty, "true")
        )
        for step in range(passes):
            volumes = assignments.groupBy("community").agg(
                F.sum("strength").alias("volume")
            )
            move_filter = (
                f"pmod(xxhash64(neighbor, {step}), {_MOVE_SAMPLING_MODULUS}) > 0"
            )
            assignments = _assign_best_communities(
                links,
                join_spread(assignments, volumes, ["community"]),
                penalty,
                move_filter,
            )
    return assignments.select("node", "community")


def _init_communities(assignments: DataFrame) -> DataFrame:
    """Resolve mutual assignments to the lower node id, then apply one round of pointer jumping."""
    for community_expr in (
        "if(next = node, least(node, community), community)",
        "next",
    ):
        joined = join_spread(
            assignments,
            assignments.selectExpr("node AS community", "community AS next"),
            ["community"],
        )
        assignments = joined.selectExpr(
            "node", "strength", f"{community_expr} AS community"
        )
    return materialize(assignments)


def _assign_best_communities(
    links: Links, assignments: DataFrame, penalty: float, move_filter: str
) -> DataFrame:
    """Assign each node to the community, its own or a neighbor's, with the highest modularity gain."""
    messages = links.leaving(assignments.drop("strength")).where(move_filter)
    candidates = (
        messages.selectExpr(
            "neighbor AS node", "strength", "community", "volume", "score", "0D AS own"
        )
        .union(
            assignments.selectExpr(
                "node", "strength", "community", "volume", "0D", "strength"
            )
        )
        .groupBy("node", "community")
        .agg(
            expr("max(strength) AS strength"),
            expr(
                f"sum(score) - double({penalty}) * max(strength) * (max(volume) - max(own)) AS gain"
            ),
        )
    )
    # The small hash term breaks ties deterministically.
    best_community = expr(
        "max_by(community, gain + strength * hash(community) * 1e-19D) AS community"
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.max("strength").alias("strength"), best_community
        )
    )
