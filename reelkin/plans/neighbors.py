"""Token-based similarity queries for films and documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.functions.clock import timestamp_ntz_literal
from reelkin.jobs.rebuild import rebuild_recommender
from reelkin.jobs.refresh import build_neighbor_store, refresh_neighbor_store
from reelkin.jobs.scoring import store_neighbors
from reelkin.operators import content, neighbors, pairs, score_counts
from reelkin.operators.bags import postings, tokens_from_json_columns
from reelkin.operators.catalog import current_listings
from reelkin.operators.plots import find_plot_neighbors
from reelkin.operators.profiles import recommend_by_profile
from reelkin.operators.ranking import LIST_LENGTH, PAGE_SIZE
from reelkin.operators.vocabulary import within_vocabulary
from reelkin.plans import sql_parts as sql
from reelkin.plans.catalog import LISTINGS_WITH_POSTERS_SQL
from reelkin.plans.inputs import (
    DEFAULT_TITLE,
    load_doc_bags,
    load_film_bags,
    load_seed_baskets,
)
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table, read_tables


def _build_neighbors_sql(
    scores_table: str = "scores",
    score_col: str = "score",
    order: str = "score",
    where: str = "true",
) -> str:
    return f"""
SELECT key AS id, row_number() OVER (PARTITION BY key ORDER BY {order} DESC, other_title, other)::INT AS rank,
       other AS neighbor_id, other_title AS neighbor_title, {score_col}
FROM {scores_table} WHERE {where} QUALIFY rank <= 20"""


def films_like_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` films most similar to ``title``."""
    bags = within_vocabulary(load_film_bags(spark, data_dir), title=title)
    return neighbors.recommend_for_item(bags, title, k).withColumnRenamed("key", "id")


FILMS_LIKE_TITLE_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT row_number() OVER (ORDER BY score DESC, other_title, other)::INT AS rank, other AS id, other_title AS title,
       score
FROM scores s WHERE s.title = '{DEFAULT_TITLE}' QUALIFY rank <= 20
"""


def scores_against_title(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Score each film named ``title`` (``key_i``) against every film that shares a token with it (``key_j``)."""
    all_postings = postings(materialize(load_film_bags(spark, data_dir)))
    query_postings = all_postings.where(col("title") == title).selectExpr(
        "key AS key_i", "token", "tf"
    )
    return pairs.pair_dot_product(
        query_postings, all_postings.selectExpr("key AS key_j", "token", "tf")
    )


SCORES_AGAINST_TITLE_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT a.key AS key_i, b.key AS key_j, sum(a.tf * b.tf)::DOUBLE AS score
FROM postings a JOIN postings b USING (token) WHERE a.title = '{DEFAULT_TITLE}' GROUP BY ALL
"""


def film_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Write and return each film's top-k neighbors. This serving table stays small as the catalog grows."""
    return store_neighbors(
        *read_tables(spark, data_dir, "films", "film_credits"),
        new_scratch_path(spark, "neighbors"),
        k,
    ).rows


FILM_NEIGHBORS_SQL = f"WITH {sql.FILM_SCORES_CTES} {_build_neighbors_sql()}"


def film_neighbor_ids(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each film's top-k neighbor IDs without persisting them.

    The search is exact but does not enumerate pairs, so it scales to large catalogs.
    """
    return neighbors.rename_film_keys(
        neighbors.find_all_neighbors(load_film_bags(spark, data_dir), k)
    ).drop("neighbor_title")


def doc_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each document's top-k neighbors by shared genres, cast and directors."""
    neighbors_df = neighbors.find_all_neighbors(load_doc_bags(spark, data_dir), k)
    return neighbors_df.withColumnsRenamed(
        {"key": "doc_oid", "neighbor_key": "neighbor_oid"}
    )


DOC_NEIGHBORS_SQL = f"WITH {sql.DOC_SCORES_CTES} SELECT * RENAME (id AS doc_oid, neighbor_id AS neighbor_oid) FROM ({_build_neighbors_sql()})"


def cosine_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each film's top-k neighbors by cosine similarity, which does not favor films with many tokens."""
    neighbors_df = neighbors.find_cosine_neighbors(load_film_bags(spark, data_dir), k)
    return neighbors.rename_film_keys(neighbors_df).withColumnRenamed("score", "cosine")


COSINE_NEIGHBORS_SQL = f"""
WITH {sql.FILM_SCORES_CTES},
lengths AS (SELECT key, sqrt(sum(tf * tf)) AS length FROM postings GROUP BY key),
cosines AS (
  SELECT s.*, score / (a.length * b.length) AS cosine
  FROM scores s JOIN lengths a ON a.key = s.key JOIN lengths b ON b.key = other)
{_build_neighbors_sql("cosines", "cosine", "round(cosine, 9)", "cosine > 0")}
"""


def rarity_weighted_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each film's top-k neighbors using TF-IDF weights, so a shared director outweighs a shared genre."""
    return neighbors.rename_film_keys(
        neighbors.find_tfidf_neighbors(load_film_bags(spark, data_dir), k)
    )


RARITY_WEIGHTED_NEIGHBORS_SQL = f"""
WITH {sql.FILM_SCORES_CTES},
weights AS (SELECT *, tf * ln((SELECT count(*) FROM bags) / count(*) OVER (PARTITION BY token)) AS w FROM postings),
weighted AS (
  SELECT a.key, b.key AS other, b.title AS other_title, sum(a.w * b.w) AS score
  FROM weights a JOIN weights b ON a.token = b.token AND a.title <> b.title GROUP BY ALL)
{_build_neighbors_sql("weighted", order="round(score, 6)", where="score > 0")}
"""


def new_film_neighbors(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each newly listed film's top-k neighbors in the existing catalog, for use until the next rebuild."""
    films, credits, listings = read_tables(
        spark, data_dir, "films", "film_credits", "film_listings"
    )
    new_film_bags = tokens_from_json_columns(
        current_listings(listings).join(films, "id", "left_anti"), credits
    )
    return neighbors.rename_film_keys(
        neighbors.find_query_neighbors(
            new_film_bags, tokens_from_json_columns(films, credits), k
        )
    )


NEW_FILM_NEIGHBORS_SQL = f"""
WITH {sql.CURRENT_LISTINGS_CTE},
known AS (FROM films UNION ALL BY NAME FROM current_listings ANTI JOIN films USING (id)), {sql.build_film_scores_ctes("known")}
{_build_neighbors_sql(where="key NOT IN (SELECT id FROM films) AND other IN (SELECT id FROM films)")}
"""


def neighbors_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Build the neighbor store with listings delivered before ``cutoff``, then apply the rest incrementally."""
    films, credits, listings = read_tables(
        spark, data_dir, "films", "film_credits", "film_listings"
    )
    before_cutoff = col("delivered_at") < timestamp_ntz_literal(cutoff)
    store_dir = new_scratch_path(spark, "neighbor_store")
    build_neighbor_store(films, credits, listings.where(before_cutoff), store_dir)
    return refresh_neighbor_store(
        credits, listings.where(~before_cutoff), store_dir
    ).rows


REVISED_FILM_NEIGHBORS_SQL = f"""
WITH {sql.CURRENT_LISTINGS_CTE},
revised AS (FROM current_listings UNION ALL BY NAME FROM films ANTI JOIN current_listings USING (id)),
{sql.build_film_scores_ctes("revised")} {_build_neighbors_sql()}
"""


def recommender_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the top 12 recommendation cards per title from the raw catalogs.

    Pass the same ``output_dir`` to resume an interrupted run.
    """
    sources = read_tables(spark, data_dir, "film_listings", "film_docs", "film_credits")
    return rebuild_recommender(
        *sources, output_dir or new_scratch_path(spark, "rebuild")
    ).rows


RECOMMENDER_REBUILD_SQL = f"""
WITH merged AS ({LISTINGS_WITH_POSTERS_SQL}), {sql.build_film_scores_ctes("merged", "title")}
SELECT key AS seed_title, row_number() OVER (PARTITION BY key ORDER BY score DESC, other)::INT AS rank,
       id, m.title, poster, tagline, score
FROM scores JOIN merged m ON m.title = other QUALIFY rank <= 12
"""


def serving_pair_table(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the pairs needed to serve baskets, including zero scores. The result grows linearly with the catalog."""
    return content.build_serving_pairs(load_film_bags(spark, data_dir), k)


SERVING_PAIR_TABLE_SQL = f"""
WITH {sql.FILM_SCORES_CTES},
shortlists AS (
  SELECT title, other_title FROM scores GROUP BY title, other_title
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY max(score) DESC, other_title) <= 14)
SELECT DISTINCT least(title, other_title) AS title_i, greatest(title, other_title) AS title_j, score
FROM scores SEMI JOIN shortlists USING (title, other_title)
"""


def pair_rows_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each title would have as ``title_i`` in the catalog's full pair table."""
    return pairs.count_later_pairs(read_table(spark, data_dir, "films"), "title")


PAIR_ROWS_PER_TITLE_SQL = """
SELECT i.title, count(j.id) AS n_pairs FROM films i LEFT JOIN films j ON i.title < j.title
WHERE i.title IS NOT NULL GROUP BY ALL
"""


def strong_pairs(spark: SparkSession, data_dir: str, min_score: float = 5) -> DataFrame:
    """Return film pairs that score at least ``min_score``, such as sequels and films by the same team."""
    return pairs.strong_pairs(load_film_bags(spark, data_dir), min_score).toDF(
        "id_i", "id_j", "title_i", "title_j", "score"
    )


STRONG_PAIRS_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT key AS id_i, other AS id_j, title AS title_i, other_title AS title_j, score
FROM scores WHERE title < other_title AND score >= 5
"""


def overlap_pairs(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.5
) -> DataFrame:
    """Return film pairs with a token Jaccard similarity of at least ``min_overlap``, such as sequels and duplicates."""
    return pairs.overlapping_pairs(load_film_bags(spark, data_dir), min_overlap).toDF(
        "id_i", "id_j", "overlap"
    )


OVERLAP_PAIRS_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT a.key AS id_i, b.key AS id_j,
       len(list_intersect(a.tokens, b.tokens)) / len(list_distinct(a.tokens || b.tokens)) AS overlap
FROM dots d JOIN bags a ON a.key = d.key JOIN bags b ON b.key = d.other WHERE id_i < id_j AND overlap >= 0.5
"""


def basket_profile_recommend(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Recommend films for each basket directly from tokens, favoring films similar to multiple seeds."""
    recommendations = recommend_by_profile(
        load_seed_baskets(spark, data_dir), load_film_bags(spark, data_dir), k
    )
    return recommendations.withColumnRenamed("key", "id")


BASKET_PROFILE_RECOMMEND_SQL = f"""
WITH {sql.FILM_SCORES_CTES}, {sql.SEED_BASKETS_CTE},
seeds AS (SELECT DISTINCT basket_id, seeds, unnest(seeds) AS seed FROM baskets),
summed AS (
  SELECT basket_id, other AS id, other_title AS title, sum(score) AS score
  FROM seeds JOIN scores s ON s.title = seed WHERE NOT list_contains(seeds, other_title) GROUP BY ALL)
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, title, id)::INT AS rank, id, title,
       score
FROM summed QUALIFY rank <= 12
"""


def neighbor_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens each film shares with its top-ranked neighbor."""
    return neighbors.rename_film_keys(
        content.explain_best_neighbor(load_film_bags(spark, data_dir))
    )


NEIGHBOR_EXPLANATIONS_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT id, a.token, neighbor_id, a.tf::INT AS own_count, b.tf::INT AS neighbor_count, score
FROM ({_build_neighbors_sql()}) JOIN postings a ON a.key = id JOIN postings b ON b.key = neighbor_id AND b.token = a.token
WHERE rank = 1
"""


def film_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's total and mean score against the catalog, to identify generic or isolated films."""
    return score_counts.compute_score_totals(
        load_film_bags(spark, data_dir)
    ).withColumnRenamed("key", "id")


FILM_SCORE_TOTALS_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT key AS id, b.title, count(score) AS n_pairs, coalesce(sum(score), 0)::BIGINT AS score_sum,
       avg(score) AS mean_score
FROM bags b LEFT JOIN scores USING (key) WHERE b.title IS NOT NULL GROUP BY ALL
"""


def film_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of film pairs for each score."""
    return score_counts.compute_score_histogram(load_film_bags(spark, data_dir))


FILM_SCORE_HISTOGRAM_SQL = f"""
WITH {sql.FILM_SCORES_CTES} SELECT score, count(*) AS n_pairs FROM scores WHERE title < other_title GROUP BY score
"""


def approx_pair_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair table's exact row count at score thresholds 1, 2 and 3 without building the table."""
    return score_counts.count_pairs_by_threshold(
        load_film_bags(spark, data_dir)
    ).withColumnRenamed("n_pairs", "est_pairs")


PAIR_TABLE_SIZE_SQL = f"""
WITH {sql.FILM_SCORES_CTES}
SELECT min_score, count(score) AS n_all_pairs, count(score) FILTER (score >= min_score) AS est_pairs
FROM (VALUES (1), (2), (3)) AS thresholds(min_score) LEFT JOIN scores ON title < other_title GROUP BY min_score
"""


def approx_plot_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, max_loss: float = 0.02
) -> DataFrame:
    """Return each document's approximate top-k neighbors by plot similarity.

    The sum of the cosine similarities is within ``max_loss`` of the optimum.
    """
    return find_plot_neighbors(read_table(spark, data_dir, "film_docs"), k, max_loss)
