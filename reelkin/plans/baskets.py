"""Queries that validate logged baskets and generate and evaluate their recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.baskets import check_basket_size
from reelkin.jobs.serving import answer_baskets, load_serving_tables
from reelkin.operators import baskets, recommend
from reelkin.operators.ranking import PAGE_SIZE
from reelkin.operators.spelling import suggest_titles
from reelkin.operators.visits import sessionize_requests
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import (
    load_stored_pairs,
    load_seed_baskets,
    load_staged_baskets,
)
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, read_tables

_STAGED_CTES = """
staged AS (SELECT DISTINCT basket_id, [coalesce(t, '') FOR t IN titles] AS titles FROM basket_requests
  WHERE route = 'stage'),
entries AS (SELECT basket_id, generate_subscripts(titles, 1)::INT - 1 AS pos, unnest(titles) AS title FROM staged),
absent AS (FROM entries ANTI JOIN films USING (title)),
absent_lists AS (SELECT basket_id, string_agg(title, ',' ORDER BY pos) AS missing FROM absent GROUP BY basket_id),
found AS (SELECT DISTINCT basket_id, id, title, poster, tagline FROM entries JOIN films USING (title)),
checked AS (
  SELECT *, CASE WHEN len(titles) > 3 THEN 'too_many' WHEN len(titles) = 0 THEN 'empty'
                 WHEN missing IS NOT NULL THEN 'unknown_title' ELSE 'ok' END AS status
  FROM staged LEFT JOIN absent_lists USING (basket_id))"""
_RECOMMENDATION_CTES = f"{sql.SEED_BASKETS_CTE}, {sql.BASKET_EDGES_CTES}"


def _build_ranked_cards_sql(scores_relation: str) -> str:
    return f"""
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, title, id)::INT AS rank,
       id, title, poster, tagline, score
FROM {scores_relation} JOIN films USING (title)"""


def basket_size_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the basket size of each logged request, both with and without blank titles."""
    return read_table(spark, data_dir, "basket_requests").select(
        "basket_id",
        check_basket_size("titles").alias("with_blanks"),
        check_basket_size("titles", drop_blank=True).alias("without_blanks"),
    )


BASKET_SIZE_CHECKS_SQL = """
SELECT basket_id, CASE WHEN n > 3 THEN 'too_many' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS with_blanks,
       CASE WHEN filled > 3 THEN 'too_many' WHEN filled = 0 THEN 'empty' ELSE 'ok' END AS without_blanks
FROM (SELECT basket_id, len(titles) AS n, len([t FOR t IN titles IF t <> '']) AS filled FROM basket_requests)
"""


def missing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged basket entries that are missing from the catalog."""
    return baskets.find_missing_entries(
        load_staged_baskets(spark, data_dir), read_table(spark, data_dir, "films")
    )


MISSING_ENTRIES_SQL = f"WITH {_STAGED_CTES} SELECT * FROM absent"


def missing_title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles missing from the catalog as one comma-separated list per staged basket."""
    return baskets.list_missing_titles(missing_entries(spark, data_dir))


MISSING_TITLE_LISTS_SQL = f"WITH {_STAGED_CTES} SELECT * FROM absent_lists"


def basket_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged basket for an invalid size or unknown titles."""
    return baskets.validate_basket(
        load_staged_baskets(spark, data_dir), read_table(spark, data_dir, "films")
    ).drop("titles")


BASKET_VALIDATE_SQL = f"""
WITH {_STAGED_CTES}
SELECT basket_id, status, len(titles)::INT AS n_titles,
       if(n_titles BETWEEN 1 AND 3, (SELECT count(*) FROM found f WHERE f.basket_id = c.basket_id), NULL) AS n_found,
       if(status = 'unknown_title', missing, NULL) AS missing
FROM checked c
"""


def basket_stage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film cards for each staged basket that passes validation."""
    return baskets.get_staged_cards(
        load_staged_baskets(spark, data_dir), read_table(spark, data_dir, "films")
    )


BASKET_STAGE_CARDS_SQL = f"WITH {_STAGED_CTES} SELECT found.* FROM found JOIN checked USING (basket_id) WHERE status = 'ok'"


def basket_recommend(
    spark: SparkSession,
    data_dir: str,
    k: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return recommended film cards for each basket of one to three seeds, using the stored pair table."""
    tables = read_tables(spark, data_dir, "basket_requests", "stored_pairs", "films")
    return answer_baskets(
        *tables, output_dir or new_scratch_path(spark, "baskets"), k
    ).rows


BASKET_RECOMMEND_SQL = (
    f"WITH {_RECOMMENDATION_CTES} {_build_ranked_cards_sql('merged')}"
)


def load_and_serve(
    spark: SparkSession, data_dir: str, serving_dir: str | None = None
) -> DataFrame:
    """Load the catalog and score files into serving tables, then use them to recommend film cards for each basket."""
    serving_dir = serving_dir or new_scratch_path(spark, "serving")
    load_serving_tables(
        *read_tables(spark, data_dir, "films", "stored_pairs", "pair_lines"),
        serving_dir,
    )
    serving_tables = read_tables(spark, serving_dir, "stored_pairs", "films")
    return answer_baskets(
        read_table(spark, data_dir, "basket_requests"),
        *serving_tables,
        f"{serving_dir}/baskets",
    ).rows


LOADED_RECOMMENDATIONS_SQL = f"""
WITH {sql.PARSED_PAIR_LINES_CTE},
loaded AS (
  SELECT title_i, title_j, cosine_similarity FROM stored_pairs
  UNION ALL SELECT title_i, title_j, score FROM parsed QUALIFY bool_and(good) OVER (PARTITION BY file_name)),
{_RECOMMENDATION_CTES.replace("stored_pairs", "loaded")} {_build_ranked_cards_sql("merged")}
"""


def basket_title_scores(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Return each basket's recommended titles and ranking scores before the catalog join."""
    edges = recommend.build_basket_edges(
        load_seed_baskets(spark, data_dir),
        recommend.build_seed_shortlists(load_stored_pairs(spark, data_dir), k),
    )
    return recommend.merge_seed_scores(edges, k)


BASKET_TITLE_SCORES_SQL = f"WITH {_RECOMMENDATION_CTES} SELECT * FROM merged"


def basket_best_candidates(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Return each basket's candidate titles ranked by maximum score, with the seed that produced each score."""
    return recommend.get_best_candidates(
        load_stored_pairs(spark, data_dir), load_seed_baskets(spark, data_dir), k
    )


BASKET_BEST_CANDIDATES_SQL = (
    f"WITH {_RECOMMENDATION_CTES} SELECT * EXCLUDE (first_n) FROM candidates"
)


def basket_cards_by_best_score(
    spark: SparkSession, data_dir: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the same cards as :func:`basket_recommend`, ranked by each title's maximum score instead of its last."""
    films = read_table(spark, data_dir, "films")
    return recommend.recommend_for_basket(
        load_stored_pairs(spark, data_dir),
        films,
        load_seed_baskets(spark, data_dir),
        k,
        "max",
    )


BASKET_CARDS_BY_BEST_SCORE_SQL = f"""
WITH {_RECOMMENDATION_CTES} {_build_ranked_cards_sql("(SELECT basket_id, title, best_score AS score FROM candidates)")}
"""


def seed_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored pairs per basket that contain either of its first two titles."""
    requests = read_table(spark, data_dir, "basket_requests").dropDuplicates(
        ["basket_id"]
    )
    return recommend.top_pairs_for_baskets(load_stored_pairs(spark, data_dir), requests)


SEED_TOP_PAIRS_SQL = """
WITH seeds AS (SELECT DISTINCT basket_id, unnest(titles[:2]) AS seed FROM basket_requests),
ends AS (SELECT *, unnest([title_i, title_j]) AS seed FROM (SELECT row_number() OVER () AS row, * FROM stored_pairs)),
touched AS (SELECT DISTINCT basket_id, row, title_i, title_j, cosine_similarity AS score FROM seeds
  JOIN ends USING (seed))
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, title_i, title_j)::INT AS rank,
       title_i, title_j, score
FROM touched QUALIFY rank <= 10
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each catalog title is a seed or a recommendation, to identify titles never recommended."""
    films = read_table(spark, data_dir, "films")
    return recommend.compute_title_exposure(
        load_stored_pairs(spark, data_dir), films, load_seed_baskets(spark, data_dir)
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {_RECOMMENDATION_CTES}
SELECT DISTINCT title, (SELECT count(*) FROM seeds WHERE seed = f.title) AS n_seeded,
       (SELECT count(*) FROM candidates c WHERE c.title = f.title) AS n_recommended
FROM films f WHERE title IS NOT NULL
"""


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored scores offline by hit rate, holding out each basket's last title and seeding with the rest."""
    requests = baskets.get_baskets_for_route(
        read_table(spark, data_dir, "basket_requests"), baskets.GENERATE_ROUTE
    )
    return recommend.compute_hit_rates(load_stored_pairs(spark, data_dir), requests)


RECOMMENDATION_HIT_RATE_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT basket_id, [t FOR t IN titles IF t <> ''] AS picks, picks[:-2] AS seeds, picks[-1] AS title
  FROM basket_requests WHERE route = 'generate' AND len(picks) IN (2, 3) AND len(list_distinct(picks)) = len(picks)),
{sql.BASKET_EDGES_CTES}
SELECT len(seeds)::INT AS n_seeds, count(*) AS n_baskets, count(rank) AS n_hits, n_hits / n_baskets AS hit_rate,
       coalesce(sum(1 / rank), 0) / n_baskets AS mean_reciprocal_rank
FROM baskets LEFT JOIN candidates USING (basket_id, title) GROUP BY n_seeds
"""


def titles_picked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a co-occurrence table of titles that visitors put in the same basket."""
    return baskets.find_frequent_seed_pairs(load_seed_baskets(spark, data_dir))


TITLES_PICKED_TOGETHER_SQL = f"""
WITH {sql.SEED_BASKETS_CTE},
picks AS (
  SELECT *, count(*) OVER (PARTITION BY title) AS n
  FROM (SELECT DISTINCT basket_id, unnest(seeds) AS title FROM baskets))
SELECT i.title AS title_i, j.title AS title_j, count(*) AS n_both, i.n AS n_i, j.n AS n_j,
       count(*) * (SELECT count(*) FROM baskets) / (i.n * j.n) AS lift
FROM picks i JOIN picks j ON i.basket_id = j.basket_id AND i.title < j.title
GROUP BY i.title, j.title, i.n, j.n HAVING n_both >= 2
"""


def unknown_title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested titles missing from the catalog, with request counts and spelling suggestions."""
    requests, films = read_tables(spark, data_dir, "basket_requests", "films")
    return suggest_titles(baskets.find_unknown_titles(requests, films), films)


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request logs and flag visits that complete the search, staging and recommendation funnel."""
    return sessionize_requests(
        *read_tables(spark, data_dir, "search_requests", "basket_requests")
    )


VISIT_FUNNEL_SQL = """
WITH requests AS (
  SELECT search_id, visitor_id, requested_at AS t, 'search' AS kind FROM search_requests
  UNION SELECT basket_id, visitor_id, requested_at, route FROM basket_requests),
gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY visitor_id ORDER BY t) > INTERVAL 30 MINUTE AS opens
  FROM requests WHERE visitor_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY t) AS visit FROM gaps),
visits AS (
  SELECT visitor_id, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (kind = 'search') AS n_searches,
         count(*) FILTER (kind = 'stage') AS n_staged, count(*) FILTER (kind = 'generate') AS n_generated,
         min(t) FILTER (kind = 'search') AS searched, list(t) FILTER (kind = 'stage') AS stages,
         max(t) FILTER (kind = 'generate') AS answered
  FROM numbered GROUP BY visitor_id, visit)
SELECT * EXCLUDE (searched, stages, answered),
       coalesce(len([s FOR s IN stages IF s BETWEEN searched AND answered]) > 0, false) AS completed
FROM visits
"""
