"""Batch recommendations for a table of baskets (``basket_id``, ``seeds``), computed from a pair table.

A popular seed appears in many baskets and many pairs, so joining the two tables directly would be quadratic. Each
title's pairs are first pruned to a shortlist that is provably long enough for any basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    collect_set,
    expr,
    size,
    struct,
)

from reelkin.functions.baskets import MAX_SEEDS, without_blanks
from reelkin.operators.pair_store import (
    BEST_PAIR_FIRST,
    PAIR_KEY,
    TOP_PAIRS,
    symmetrize_pairs,
    normalize_pair_order,
)
from reelkin.operators.ranking import PAGE_SIZE, add_row_numbers, row_number, top_k
from reelkin.operators.skew import join_spread, join_tiled
from reelkin.schemas import CARD_COLUMNS
from reelkin.sources.scratch import materialize

_SCORE_AGGREGATORS = {"last_seen": F.min, "max": F.max}


def build_seed_shortlists(pairs: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return, per ``seed``, the ``partners`` that can rank in a basket's top ``k``, with their distinct ``scores``.

    A shortlist holds the top ``k`` partners plus one for each other seed in a basket, since those seeds may be among
    them. Scores count matches between short token lists, so a pair has few distinct scores even after repeated loads.
    """
    scores = (
        normalize_pair_order(pairs.select(*PAIR_KEY, "score"))
        .groupBy(*PAIR_KEY)
        .agg(collect_set("score").alias("scores"))
    )
    partners = symmetrize_pairs(scores.withColumn("best", array_max("scores")))
    shortlisted = top_k(partners, ["seed"], "best DESC, title", k + MAX_SEEDS - 1)
    return shortlisted.groupBy("seed").agg(
        expr("collect_list(struct(title, scores)) AS partners")
    )


def build_basket_edges(baskets: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Return ``basket_id``, ``seed``, ``title`` and ``score`` for shortlisted pairs with exactly one basket seed."""
    seeds = baskets.selectExpr("basket_id", "seeds", "explode(seeds) AS seed")
    return (
        join_spread(seeds, shortlists, ["seed"])
        .repartition("basket_id")
        .selectExpr("basket_id", "seeds", "seed", "inline(partners)")
        .where("NOT array_contains(seeds, title)")
        .selectExpr("basket_id", "seed", "title", "explode(scores) AS score")
    )


def topk_distinct_candidates(edges: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each basket's top ``k`` titles by ``best_score``. ``best_seed`` is the lowest seed with that score."""
    best_edges = top_k(edges, ["basket_id", "title"], "score DESC, seed", 1)
    ranked = top_k(best_edges, ["basket_id"], "score DESC, title", k)
    return ranked.selectExpr(
        "basket_id", "rank", "title", "score AS best_score", "seed AS best_seed"
    )


def merge_seed_scores(
    edges: DataFrame, k: int = PAGE_SIZE, combine: str = "last_seen"
) -> DataFrame:
    """Aggregate edges into one ``score`` for each of a basket's top ``k`` titles.

    A basket's edges are included in descending score order, up to the first edge of its ``k``-th title. ``last_seen``
    takes the score of a title's last edge in that range, which is the lowest; ``max`` takes the highest.
    """
    if combine not in _SCORE_AGGREGATORS:
        raise ValueError(f"combine must be one of {sorted(_SCORE_AGGREGATORS)}")
    preceding_title_count = expr(
        "count_if(visit = 1) OVER (PARTITION BY basket_id ORDER BY score DESC, title, seed, visit "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    numbered = edges.withColumn(
        "visit", row_number(["basket_id", "title"], "score DESC, seed")
    )
    top_edges = numbered.withColumn("titles_ahead", preceding_title_count).where(
        f"titles_ahead < {k}"
    )
    return top_edges.groupBy("basket_id", "title").agg(
        _SCORE_AGGREGATORS[combine]("score").alias("score")
    )


def join_lookup_cards(scored_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ranked cards for each basket's scored titles.

    Unknown titles are dropped, and a title shared by several films yields several cards. Titles are ranked while
    their rows are still narrow: a title's rank offset is the cumulative card count of the preceding titles. The
    cards are joined last, so they are never shuffled or sorted by basket.
    """
    cards = catalog.select(*CARD_COLUMNS).where("title IS NOT NULL")
    cards = materialize(add_row_numbers(cards, ["title"], "id", "place"))
    with_card_counts = join_spread(
        scored_titles.select("basket_id", "title", "score"),
        cards.groupBy("title").count(),
        ["title"],
    )
    offset_expr = "sum(count) OVER (PARTITION BY basket_id ORDER BY score DESC, title ROWS UNBOUNDED PRECEDING) - count"
    ranked = materialize(
        with_card_counts.selectExpr(
            "basket_id", "title", "score", f"{offset_expr} AS ahead"
        )
    )
    joined = join_tiled(ranked, cards, ["title"])
    return joined.selectExpr(
        "basket_id", "int(ahead + place) AS rank", *CARD_COLUMNS, "score"
    )


def recommend_from_shortlists(
    shortlists: DataFrame,
    catalog: DataFrame,
    baskets: DataFrame,
    k: int = PAGE_SIZE,
    combine: str = "last_seen",
) -> DataFrame:
    """Recommend as in :func:`recommend_for_basket`, reusing :func:`build_seed_shortlists` output across batches."""
    return join_lookup_cards(
        merge_seed_scores(build_basket_edges(baskets, shortlists), k, combine), catalog
    )


def recommend_for_basket(
    pairs: DataFrame,
    catalog: DataFrame,
    baskets: DataFrame,
    k: int = PAGE_SIZE,
    combine: str = "last_seen",
) -> DataFrame:
    """Return ranked cards for each basket's top ``k`` titles, excluding its seeds. Unknown seeds are ignored."""
    return recommend_from_shortlists(
        build_seed_shortlists(pairs, k), catalog, baskets, k, combine
    )


def get_best_candidates(
    pairs: DataFrame, baskets: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Compute :func:`topk_distinct_candidates` directly from a pair table."""
    return topk_distinct_candidates(
        build_basket_edges(baskets, build_seed_shortlists(pairs, k)), k
    )


def top_pairs_for_baskets(
    pairs: DataFrame, baskets: DataFrame, max_seeds: int = 2, k: int = TOP_PAIRS
) -> DataFrame:
    """Return each basket's top ``k`` pairs containing one of its first ``max_seeds`` titles, keeping duplicates."""
    pairs_by_seed = pairs.selectExpr(
        *PAIR_KEY, "score", "explode(array_distinct(array(title_i, title_j))) AS seed"
    )
    grouped = top_k(pairs_by_seed, ["seed"], BEST_PAIR_FIRST, k).groupBy("seed")
    best_rows = grouped.agg(collect_list(struct(*PAIR_KEY, "score")).alias("best_rows"))
    seeds = baskets.selectExpr(
        "basket_id",
        f"array_distinct(array_compact(slice(titles, 1, {max_seeds}))) AS seeds",
    )
    candidates = join_spread(
        seeds.selectExpr("*", "explode(seeds) AS seed"), best_rows, ["seed"]
    )
    candidates = candidates.repartition("basket_id").selectExpr(
        "basket_id", "seeds", "seed", "inline(best_rows)"
    )
    # A top-k pair of two seeds appears in both seeds' lists; keep only the title_i match to avoid double counting.
    deduplicated = candidates.where(
        "seed = title_i OR NOT array_contains(seeds, title_i)"
    ).select("basket_id", *PAIR_KEY, "score")
    return top_k(deduplicated, ["basket_id"], BEST_PAIR_FIRST, k).select(
        "basket_id", "rank", *PAIR_KEY, "score"
    )


def compute_title_exposure(
    pairs: DataFrame, catalog: DataFrame, baskets: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Count the baskets in which each catalog title is a seed (``n_seeded``) or recommended (``n_recommended``)."""
    baskets = baskets.select("basket_id", "seeds")
    title_roles = (
        catalog.selectExpr("title", "'listed' AS role")
        .union(baskets.selectExpr("explode(seeds)", "'seeded'"))
        .union(
            get_best_candidates(pairs, baskets, k).selectExpr("title", "'recommended'")
        )
    )
    counts = (
        expr(f"count_if(role = '{role}') AS n_{role}")
        for role in ("listed", "seeded", "recommended")
    )
    return (
        title_roles.where("title IS NOT NULL")
        .groupBy("title")
        .agg(*counts)
        .where("n_listed > 0")
        .drop("n_listed")
    )


def compute_hit_rates(
    pairs: DataFrame, baskets: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Compute the leave-last-out hit rate and mean reciprocal rank per ``n_seeds``.

    For each basket of two or three distinct ``titles``, the last is held out and the others are used as seeds.
    """
    eval_baskets = materialize(
        baskets.select("basket_id", without_blanks("titles").alias("titles"))
        .where(
            f"size(titles) BETWEEN 2 AND {MAX_SEEDS} AND size(array_distinct(titles)) = size(titles)"
        )
        .selectExpr(
            "basket_id",
            "slice(titles, 1, size(titles) - 1) AS seeds",
            "element_at(titles, -1) AS title",
        )
    )
    outcomes = eval_baskets.join(
        get_best_candidates(pairs, eval_baskets, k), ["basket_id", "title"], "left"
    )
    return outcomes.groupBy(size("seeds").alias("n_seeds")).agg(
        expr("count(*) AS n_baskets"),
        expr("count(rank) AS n_hits"),
        expr("count(rank) / count(*) AS hit_rate"),
        expr("avg(coalesce(1D / rank, 0D)) AS mean_reciprocal_rank"),
    )
