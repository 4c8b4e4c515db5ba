"""Queries and maintenance for a pair table with the columns ``title_i``, ``title_j`` and ``score``.

Loads are append-only, so a pair can appear several times, in either order and with different scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    sort_array,
    transform,
)

from reelkin.functions.tokens import hash_tokens, token_score
from reelkin.operators.neighbors import find_query_neighbors
from reelkin.operators.ranking import LIST_LENGTH, top_k, topk_by_score
from reelkin.operators.skew import join_spread, join_tiled, materialize_if_large
from reelkin.settings import RARE_TOKEN_THRESHOLD
from reelkin.sources.scratch import materialize

PAIR_KEY = ("title_i", "title_j")
BEST_PAIR_FIRST = "score DESC, title_i, title_j"
TOP_PAIRS = 10

_ORDERED_TITLE_EXPRS = (
    "least(title_i, title_j) AS title_i",
    "greatest(title_i, title_j) AS title_j",
)


def from_storage_schema(pairs: DataFrame) -> DataFrame:
    """Rename the stored ``cosine_similarity`` column to the more accurate ``score``."""
    return pairs.withColumnRenamed("cosine_similarity", "score")


def to_storage_schema(pairs: DataFrame) -> DataFrame:
    """Rename ``score`` to ``cosine_similarity``, which consumers of score files and the pair table expect."""
    return pairs.withColumnRenamed("score", "cosine_similarity")


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Swap the titles of reversed rows so that ``title_i <= title_j``."""
    return pairs.selectExpr(*_ORDERED_TITLE_EXPRS, "* EXCEPT (title_i, title_j)")


def dedup_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per unordered pair with its highest score, dropping self-pairs."""
    return (
        normalize_pair_order(pairs.where("title_i <> title_j"))
        .groupBy(*PAIR_KEY)
        .agg(F.max("score").alias("score"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row in both directions as ``seed`` and ``title`` in a single scan, dropping self-pairs."""
    return pairs.where("title_i <> title_j").selectExpr(
        "stack(2, title_i, title_j, title_j, title_i) AS (seed, title)",
        "* EXCEPT (title_i, title_j)",
    )


def filter_pairs_by_seeds(pairs: DataFrame, seeds: Sequence[str]) -> DataFrame:
    """Keep rows where either title is a seed. The predicate is pushed down to the file scan."""
    return pairs.where(
        col("title_i").isin(list(seeds)) | col("title_j").isin(list(seeds))
    )


def unpivot_pairs(pairs: DataFrame, excluded_title: str) -> DataFrame:
    """Unpivot both titles of each pair into ``title`` and ``score`` rows, omitting ``excluded_title``."""
    return pairs.selectExpr("stack(2, title_i, title_j) AS title", "score").where(
        col("title") != excluded_title
    )


def orient_pairs(pairs: DataFrame, seeds: Sequence[str]) -> DataFrame:
    """Return the rows where exactly one title is a seed, as ``seed``, ``title`` and ``score``."""
    directed = symmetrize_pairs(
        filter_pairs_by_seeds(pairs, seeds).select(*PAIR_KEY, "score")
    )
    return directed.where(~col("title").isin(list(seeds)))


def top_pairs_for_seeds(
    pairs: DataFrame, seeds: Sequence[str], max_seeds: int = 2, k: int = TOP_PAIRS
) -> DataFrame:
    """Return the top ``k`` rows containing any of the first ``max_seeds`` seeds, including pairs of two seeds."""
    return top_k(
        filter_pairs_by_seeds(pairs, seeds[:max_seeds]).select(*PAIR_KEY, "score"),
        [],
        BEST_PAIR_FIRST,
        k,
    )


def top_pairs_per_title(pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` rows for each title as ``seed``. Rows are not deduplicated, so a title can repeat."""
    return topk_by_score(
        symmetrize_pairs(pairs.select(*PAIR_KEY, "score")), k, ["seed"]
    )


def compute_score_quantiles(pairs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute ``n_scores``, ``p50``, ``p90`` and ``p99`` per title, with a rank error of at most 1/``accuracy``."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], accuracy).alias("q")
    title_stats = (
        symmetrize_pairs(pairs.select(*PAIR_KEY, "score"))
        .groupBy("title")
        .agg(count("*").alias("n_scores"), quantiles)
    )
    return title_stats.selectExpr(
        "title", "n_scores", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def audit_loads(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count self-pair, reversed, zero-score and orphaned rows, and first-seen pairs, for each ``loaded_at``."""
    flagged = normalize_pair_order(
        pairs.withColumn("reversed", expr("title_i > title_j"))
    )
    pair_counts = materialize(
        flagged.groupBy(*PAIR_KEY, "loaded_at").agg(
            count("*").alias("n"),
            count_if("reversed").alias("reversed"),
            expr("count_if(score = 0) AS zero"),
        )
    )
    load_stats = (
        _flag_known_titles(pair_counts, catalog)
        .groupBy("loaded_at")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(title_i = title_j, n, 0)) AS n_self"),
            expr("sum(reversed) AS n_reversed"),
            expr("sum(zero) AS n_zero"),
            expr("sum(if(known, 0, n)) AS n_orphaned"),
        )
    )
    new_pair_counts = (
        pair_counts.groupBy(*PAIR_KEY)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("loaded_at")
        .count()
    )
    return load_stats.join(new_pair_counts, "loaded_at", "left").selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS n_new_pairs"
    )


def compact_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per unordered pair of distinct catalog titles, with the highest score from its latest load."""
    grouped = normalize_pair_order(pairs.where("title_i <> title_j")).groupBy(*PAIR_KEY)
    latest = grouped.agg(expr("max(struct(loaded_at, score)) AS row")).select(
        *PAIR_KEY, "row.score", "row.loaded_at"
    )
    return (
        _flag_known_titles(materialize_if_large(latest), catalog)
        .where("known")
        .select(*latest.columns)
    )


def _flag_known_titles(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    titles = materialize_if_large(
        catalog.select("title", lit(True).alias("known")).distinct()
    )
    for title_col in PAIR_KEY:
        pairs = join_spread(
            pairs, titles.toDF(title_col, f"known_{title_col}"), [title_col], "left"
        )
    return pairs.selectExpr(
        "* EXCEPT (known_title_i, known_title_j)",
        "known_title_i AND known_title_j AS known",
    )


def upsert_pairs(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, replacing all existing rows of each updated pair.

    ``updates`` must have one row per pair, with the lower title first. ``origin`` records whether a row ``replaced``
    existing rows, was ``inserted`` or was ``kept`` unchanged. Duplicates among unchanged rows are preserved.
    """
    updates = materialize(updates)
    keyed = existing.selectExpr(*_ORDERED_TITLE_EXPRS, "struct(*) AS row")
    unchanged = join_spread(
        keyed, updates.select(*PAIR_KEY), PAIR_KEY, "left_anti"
    ).selectExpr("row.*", "'kept' AS origin")
    matched_keys = (
        join_spread(keyed, updates.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .select(*PAIR_KEY)
        .distinct()
    )
    upserted = updates.join(
        matched_keys.withColumn("origin", lit("replaced")), list(PAIR_KEY), "left"
    )
    return unchanged.unionByName(upserted.fillna("inserted", ["origin"]))


def rescore_pairs(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Return the highest ``stored_score`` and recomputed ``fresh_score`` per unordered pair of distinct titles.

    ``fresh_score`` is the highest score between the two titles' items, or null if either title has no items. Titles
    with few bags are compared pairwise. That would be quadratic for a hot title, so its best bag is found by a
    neighbor search instead.
    """
    max_bags = RARE_TOKEN_THRESHOLD.get(bags.sparkSession)
    title_bags = bags.where("title IS NOT NULL").select(
        "title", sort_array(hash_tokens("tokens")).alias("tokens")
    )
    title_bags = materialize(title_bags.distinct())
    bags_by_title = materialize(
        top_k(title_bags, ["title"], "tokens", max_bags + 1)
        .groupBy("title")
        .agg(expr(f"if(count(*) <= {max_bags}, collect_list(tokens), array()) AS bags"))
    )
    paired = materialize_if_large(
        dedup_pairs(pairs).withColumnRenamed("score", "stored_score")
    )
    for title_col, bags_col in zip(PAIR_KEY, ("bags_i", "bags_j"), strict=True):
        paired = join_spread(
            paired, bags_by_title.toDF(title_col, bags_col), [title_col], "left"
        )
    max_score = array_max(
        transform(
            "bags_i",
            lambda a: array_max(transform("bags_j", lambda b: token_score(a, b))),
        )
    )
    hot_title_expr = "CASE WHEN array_size(bags_i) = 0 THEN title_i WHEN array_size(bags_j) = 0 THEN title_j END AS crowd"
    scored = paired.select(
        *PAIR_KEY, "stored_score", max_score.alias("fresh_score"), expr(hot_title_expr)
    )
    if bags_by_title.where("size(bags) = 0").isEmpty():
        return scored.drop("crowd")
    scored = materialize(scored)
    hot_pairs = scored.where("crowd IS NOT NULL")
    hot_scores = _score_hot_titles(
        hot_pairs.selectExpr("crowd", "if(crowd = title_i, title_j, title_i) AS title"),
        title_bags,
    )
    scored_hot_pairs = hot_pairs.join(hot_scores, list(PAIR_KEY), "left").select(
        *PAIR_KEY, "stored_score", "score"
    )
    return scored.where("crowd IS NULL").drop("crowd").union(scored_hot_pairs)


def _score_hot_titles(pairs: DataFrame, title_bags: DataFrame) -> DataFrame:
    """Return the highest score for each pair of a ``title`` and a hot title (the ``crowd`` column).

    Tokens are namespaced by hot title, so a single search covers all pairs.
    """
    scoped_tokens_expr = "transform(tokens, token -> xxhash64(crowd, token)) AS tokens"
    hot_bags = join_spread(
        title_bags.toDF("crowd", "tokens"),
        pairs.select("crowd").distinct(),
        ["crowd"],
        "left_semi",
    )
    queries = join_tiled(pairs, title_bags, ["title"])
    queries = materialize(
        queries.selectExpr(
            "monotonically_increasing_id() AS key", "crowd", "title", scoped_tokens_expr
        )
    )
    nearest = find_query_neighbors(
        queries,
        hot_bags.selectExpr(
            "monotonically_increasing_id() AS key", "crowd AS title", scoped_tokens_expr
        ),
        1,
    )
    return dedup_pairs(
        queries.join(nearest, "key").selectExpr(
            "crowd AS title_i", "title AS title_j", "score"
        )
    )
