"""Personalized recommendations based on visitors' basket history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reelkin.operators.baskets import generate_seed_pairs
from reelkin.operators.pair_store import PAIR_KEY, symmetrize_pairs
from reelkin.operators.ranking import PAGE_SIZE, add_row_numbers, top_k
from reelkin.operators.skew import join_spread, join_tiled, materialize_if_large
from reelkin.sources.scratch import materialize

# Seeds are never empty, so the empty string is a safe sentinel key for the popularity list joined to every visitor.
_GLOBAL_KEY_EXPR = "''"


def recommend_to_visitors(
    baskets: DataFrame, k: int = PAGE_SIZE, shrinkage: float = 10
) -> DataFrame:
    """For each ``visitor_id`` in the seeded baskets, return the top ``k`` titles that only other visitors selected.

    A title's score is the fraction of all visitors who selected it, plus its highest affinity to any of the visitor's
    seeds: the fraction of that seed's visitors who had both in one basket. ``shrinkage`` is added to that denominator
    to down-weight pairs that co-occur only once or twice.

    The result is exact for this model. A visitor with n seeds needs at most the top k + n entries of any affinity
    list, so lists are split into tiers of doubling size and each visitor is joined only to the tiers they may need.
    """
    baskets = materialize(
        baskets.where("visitor_id IS NOT NULL").select("visitor_id", "seeds")
    )
    interactions = materialize(
        baskets.selectExpr("visitor_id", "explode(seeds) AS title").distinct()
    )
    affinities = materialize(_compute_item_affinities(baskets, interactions, shrinkage))
    ranked = add_row_numbers(affinities, ["seed"], "score DESC, title", "place")
    tiers = ranked.selectExpr(
        "seed", f"{_build_tier_expr('place', k)} AS tier", "title", "score"
    )
    visitors = interactions.groupBy("visitor_id").agg(
        expr(f"{_build_tier_expr(f'count(*) + {k}', k)} AS last_tier")
    )
    lookup_keys = join_spread(interactions, visitors, ["visitor_id"]).unionByName(
        visitors.selectExpr("*", f"{_GLOBAL_KEY_EXPR} AS title")
    )
    lookup_keys = lookup_keys.selectExpr(
        "visitor_id", "title AS seed", "explode(sequence(0, last_tier)) AS tier"
    )
    candidates = join_tiled(
        materialize_if_large(lookup_keys), materialize_if_large(tiers), ["seed", "tier"]
    ).select("visitor_id", "title", "score")
    best_scores = (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .groupBy("visitor_id", "title")
        .agg(F.max("score").alias("best"), expr("any(score IS NULL) AS picked"))
    )
    return top_k(
        best_scores.where("NOT picked"), ["visitor_id"], "best DESC, title", k
    ).select("visitor_id", "rank", "title")


def _build_tier_expr(rank_expr: str, k: int) -> str:
    return f"length(bin(({rank_expr} - 1) DIV {k})) - 1"


def _compute_item_affinities(
    baskets: DataFrame, interactions: DataFrame, shrinkage: float
) -> DataFrame:
    """Compute the ``score`` of each ``title`` for a visitor who selected ``seed``."""
    n_visitors = max(interactions.select("visitor_id").distinct().count(), 1)
    visitor_counts = interactions.groupBy("title").agg(count("*").alias("fans"))
    cooccurrences = symmetrize_pairs(
        generate_seed_pairs(baskets).distinct().groupBy(*PAIR_KEY).count()
    )
    cooccurrences = join_spread(
        join_spread(materialize_if_large(cooccurrences), visitor_counts, ["title"]),
        visitor_counts.toDF("seed", "seed_fans"),
        ["seed"],
    )
    affinities = cooccurrences.selectExpr(
        "seed",
        "title",
        f"fans / {n_visitors} + count / double(seed_fans + {shrinkage}) AS score",
    )
    return affinities.union(
        visitor_counts.selectExpr(_GLOBAL_KEY_EXPR, "title", f"fans / {n_visitors}")
    )
