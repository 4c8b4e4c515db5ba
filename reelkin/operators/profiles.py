"""Token-based basket recommendations. A basket's *profile* is the sum of the token counts of its seed items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from reelkin.functions.baskets import MAX_SEEDS
from reelkin.operators.bags import postings
from reelkin.operators.neighbors import search_neighbors
from reelkin.operators.pairs import pair_dot_product
from reelkin.operators.ranking import PAGE_SIZE, top_k
from reelkin.operators.skew import (
    fan_out,
    is_small,
    join_spread,
    join_tiled,
    estimate_join_bytes,
    materialize_if_large,
)
from reelkin.settings import RARE_TOKEN_THRESHOLD
from reelkin.sources.scratch import materialize

# Approximate memory per (seed, token) row while aggregating profiles.
_PART_BYTES = 400


def recommend_by_profile(
    baskets: DataFrame, bags: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` items per basket, scored against the summed token counts of all items of its ``seeds``.

    Seed titles are never recommended, and a basket with no known seed returns no rows. Baskets with the same seeds
    are deduplicated before the search.
    """
    bags = materialize(bags)
    baskets = materialize(
        baskets.selectExpr("basket_id", "sort_array(seeds) AS excluded")
    )
    seed_sets = baskets.groupBy("excluded").agg(F.min("basket_id").alias("key"))
    seeds = materialize_if_large(
        fan_out(seed_sets, "key").selectExpr("*", "explode(excluded) AS title")
    )
    token_counts = _sum_title_postings(bags, seeds, k)
    join_bytes = estimate_join_bytes(seeds, token_counts, ["title"], _PART_BYTES)
    seed_postings = fan_out(
        join_tiled(seeds, token_counts, ["title"]), "key", n_bytes=join_bytes
    )
    profiles = seed_postings.groupBy("key", "excluded", "token").agg(
        F.sum("tf").alias("weight")
    )
    neighbors = search_neighbors(profiles, bags, k, MAX_SEEDS)
    basket_keys = materialize_if_large(
        join_spread(baskets, seed_sets, ["excluded"]).drop("excluded")
    )
    recommendations = join_spread(basket_keys, neighbors, ["key"])
    return recommendations.selectExpr(
        "basket_id", "rank", "neighbor_key AS key", "neighbor_title AS title", "score"
    )


def _sum_title_postings(bags: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """Sum term frequencies by title and token.

    A title with many items that appears in many baskets would replicate a huge vector to each basket. When that would
    cost more than one catalog scan, the vector is pruned to the tokens that can affect a result.
    """
    token_counts = materialize_if_large(
        postings(bags, keep_empty=True)
        .groupBy("title", "token")
        .agg(F.sum("tf").alias("tf"))
    )
    if is_small(bags):
        return token_counts
    hot_titles = (
        bags.groupBy("title")
        .count()
        .where(f"count > {RARE_TOKEN_THRESHOLD.get(bags.sparkSession)}")
    )
    basket_counts = seeds.groupBy("title").agg(count("*").alias("baskets"))
    titles_to_prune = materialize(
        hot_titles.join(basket_counts, "title")
        .where(f"double(count) * baskets > {bags.count()}")
        .select("title")
    )
    if titles_to_prune.isEmpty():
        return token_counts
    long_vectors = materialize(
        join_spread(token_counts, titles_to_prune, ["title"], "left_semi")
    )
    candidates = _prune_candidates(
        long_vectors, _compute_score_margins(bags, seeds, token_counts), bags, k
    )
    candidate_tokens = join_spread(
        candidates, bags.select("key", "tokens"), ["key"]
    ).selectExpr("title", "explode(tokens) AS token")
    pruned_vectors = long_vectors.join(
        candidate_tokens.distinct(), ["title", "token"], "left_semi"
    )
    unpruned_vectors = join_spread(
        token_counts, titles_to_prune, ["title"], "left_anti"
    )
    return materialize(
        unpruned_vectors.unionByName(pruned_vectors).unionByName(
            titles_to_prune, allowMissingColumns=True
        )
    )


def _compute_score_margins(
    bags: DataFrame, seeds: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Compute, per seed ``title``, an upper bound on what the other seeds in any of its baskets add to a score."""
    max_bag_size = bags.agg(F.max(size("tokens"))).first()[0]
    score_bounds = token_counts.groupBy("title").agg(
        expr(f"coalesce(max(tf), 0) * {max_bag_size} AS reach")
    )
    basket_margins = join_spread(seeds, score_bounds, ["title"]).selectExpr(
        "title", "sum(reach) OVER (PARTITION BY key) - reach AS rest"
    )
    return basket_margins.groupBy("title").agg(F.max("rest").alias("slack"))


def _prune_candidates(
    vectors: DataFrame, margins: DataFrame, bags: DataFrame, k: int
) -> DataFrame:
    """Return, per ``title``, the ``key`` of each item that could reach the top ``k`` of a basket with that title.

    Every other item trails ``k`` eligible items by more than the margin, so underestimating its score is harmless.
    """
    item_postings = postings(bags.withColumnRenamed("title", "item_title"))
    scores = materialize(
        pair_dot_product(vectors, item_postings).where("item_title <> title")
    )
    max_scores = scores.groupBy("title", "item_title").agg(F.max("score").alias("best"))
    cutoff_rank = k + MAX_SEEDS - 1
    cutoffs = (
        top_k(max_scores, ["title"], "best DESC", cutoff_rank)
        .where(f"rank = {cutoff_rank}")
        .join(margins, "title")
    )
    scores_with_cutoff = join_spread(
        scores, cutoffs.selectExpr("title", "best - slack AS bar"), ["title"], "left"
    )
    return scores_with_cutoff.where("score >= coalesce(bar, 0)").select("title", "key")
