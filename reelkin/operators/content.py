"""Tables derived from neighbor lists: match explanations and serving pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from reelkin.functions.baskets import MAX_SEEDS
from reelkin.functions.tokens import token_score
from reelkin.operators.bags import postings
from reelkin.operators.neighbors import find_all_neighbors, find_nearest_titles
from reelkin.operators.pair_store import PAIR_KEY, normalize_pair_order
from reelkin.operators.ranking import PAGE_SIZE, top_k
from reelkin.operators.skew import join_spread, join_tiled, materialize_if_large
from reelkin.sources.scratch import materialize


def explain_best_neighbor(bags: DataFrame) -> DataFrame:
    """Return one row per item and token shared with its nearest neighbor, with both counts and the pair's score."""
    bags = materialize(bags)
    nearest = (
        find_all_neighbors(bags, 1)
        .where("score > 0")
        .join(bags.select("key", "tokens"), "key")
    )
    neighbor_bags = bags.selectExpr("key AS neighbor_key", "tokens AS neighbor_tokens")
    token_counts = postings(
        join_spread(materialize_if_large(nearest), neighbor_bags, ["neighbor_key"])
    ).selectExpr(
        "key",
        "token",
        "neighbor_key",
        "tf AS own_count",
        "size(neighbor_tokens) - size(array_remove(neighbor_tokens, token)) AS neighbor_count",
        "score",
    )
    return token_counts.where("neighbor_count > 0")


def build_serving_pairs(bags: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Build the subset of the full pair table needed to serve baskets. It grows linearly with the catalog.

    Keeps each title's top ``k`` neighbor titles, plus one for each additional seed a basket can have, with every
    distinct score between their items. Each basket therefore gets the same recommendations, scores and ranks as from
    the full table, even when items share a title.
    """
    n_neighbors = k + MAX_SEEDS - 1
    grouped = bags.where("title IS NOT NULL").groupBy(
        "title", sort_array("tokens").alias("tokens")
    )
    variants = materialize(grouped.agg(F.min("key").alias("key")))
    neighbors = find_nearest_titles(variants, n_neighbors).join(
        variants.select("key", "title"), "key"
    )
    max_scores = (
        neighbors.groupBy("title", "neighbor_title")
        .agg(F.max("score").alias("score"))
        .toDF(*PAIR_KEY, "score")
    )
    pairs = (
        normalize_pair_order(
            top_k(max_scores, ["title_i"], "score DESC, title_j", n_neighbors)
        )
        .select(*PAIR_KEY)
        .distinct()
    )
    for side in "ij":
        title_tokens = variants.select("title", "tokens").toDF(
            f"title_{side}", f"tokens_{side}"
        )
        pairs = join_tiled(materialize(pairs), title_tokens, [f"title_{side}"])
    return pairs.select(
        *PAIR_KEY, token_score("tokens_i", "tokens_j").alias("score")
    ).distinct()
