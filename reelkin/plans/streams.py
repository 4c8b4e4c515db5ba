"""Streaming queries that process all available input files and return the resulting output table.

Rerunning a query with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import sql_parts as sql
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, read_tables, stream_table
from reelkin.streaming import feeds, requests


def stream_pair_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each valid line from the score files exactly once."""
    return feeds.load_pairs(
        stream_table(spark, data_dir, "pair_lines"),
        _resolve_output_dir(spark, output_dir),
    )


GOOD_PAIR_LINES_SQL = f"""
WITH {sql.PARSED_PAIR_LINES_CTE} SELECT line_id, file_name, title_i, title_j, score FROM parsed WHERE good
"""


def stream_title_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each title's top 12 neighbors from the scores ingested so far."""
    return feeds.track_partners(
        stream_table(spark, data_dir, "pair_lines"),
        _resolve_output_dir(spark, output_dir),
    )


BEST_PARTNERS_SQL = f"""
WITH {sql.PARSED_PAIR_LINES_CTE}
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY max(score) DESC, title)::INT AS rank, title,
       max(score) AS best_score
FROM (SELECT unnest([title_i, title_j]) AS seed_title, unnest([title_j, title_i]) AS title, score
      FROM parsed WHERE good AND title_i <> title_j)
GROUP BY seed_title, title QUALIFY rank <= 12
"""


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each film's latest listing, handling late, duplicate and out-of-order revisions."""
    latest_listings = feeds.track_listings(
        stream_table(spark, data_dir, "film_listings"),
        _resolve_output_dir(spark, output_dir),
    )
    return latest_listings.select(
        "id", "listing_id", "title", "tagline", "keywords", "genres", "revised_at"
    )


CURRENT_LISTINGS_SQL = f"""
WITH {sql.CURRENT_LISTINGS_CTE} SELECT id, listing_id, title, tagline, keywords, genres, revised_at FROM current_listings
"""


def stream_token_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain token counts across the documents ingested so far."""
    return feeds.count_tokens(
        stream_table(spark, data_dir, "film_docs"),
        _resolve_output_dir(spark, output_dir),
    )


TOKEN_COUNTS_SQL = f"""
WITH {sql.DOC_SCORES_CTES} SELECT token, sum(tf)::BIGINT AS term_count, count(*) AS doc_count FROM postings GROUP BY token
"""


def stream_basket_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate recommendation cards exactly once per basket, even for late or duplicate requests."""
    baskets = stream_table(spark, data_dir, "basket_requests")
    pairs, films = read_tables(spark, data_dir, "stored_pairs", "films")
    return requests.recommend_baskets(
        baskets, pairs, films, _resolve_output_dir(spark, output_dir)
    )


def stream_basket_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accepted and rejected baskets per hour, grouping rejections by reason."""
    baskets = stream_table(spark, data_dir, "basket_requests")
    return requests.count_statuses(
        baskets,
        read_table(spark, data_dir, "films"),
        _resolve_output_dir(spark, output_dir),
    )


HOURLY_STATUS_COUNTS_SQL = """
WITH lists AS (
  SELECT DISTINCT basket_id, date_trunc('hour', requested_at) AS hour_start, route,
         [coalesce(t, '') FOR t IN titles IF route <> 'generate' OR t <> ''] AS picks
  FROM basket_requests),
failing AS (SELECT basket_id FROM (SELECT basket_id, unnest(picks) AS title FROM lists) ANTI JOIN films USING (title))
SELECT hour_start, route, status, count(*) AS n_baskets
FROM (SELECT *, CASE WHEN len(picks) > 3 THEN 'too_many' WHEN len(picks) = 0 THEN 'empty'
                     WHEN route = 'stage' AND basket_id IN (FROM failing) THEN 'unknown_title' ELSE 'ok' END AS status
      FROM lists)
GROUP BY ALL
"""


def stream_trending_seeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 10 most requested seed titles in each 24-hour sliding window."""
    return requests.track_trending(
        stream_table(spark, data_dir, "basket_requests"),
        _resolve_output_dir(spark, output_dir),
    )


TRENDING_SEEDS_SQL = f"""
WITH {sql.SEED_BASKETS_CTE}
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, title)::INT AS rank, title,
       count(*) AS n_baskets
FROM (SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - back * INTERVAL 6 HOUR AS window_start,
             unnest(list_distinct(seeds)) AS title
      FROM baskets, range(4) AS steps(back))
GROUP BY window_start, title QUALIFY rank <= 10
"""


def stream_search_to_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each search to the first basket, if any, staged by the same visitor within the next 10 minutes."""
    searches, baskets = (
        stream_table(spark, data_dir, name)
        for name in ("search_requests", "basket_requests")
    )
    return requests.track_conversions(
        searches, baskets, _resolve_output_dir(spark, output_dir)
    )


SEARCH_TO_STAGE_SQL = """
SELECT DISTINCT ON (search_id) search_id, s.visitor_id, basket_id,
       epoch_us(b.requested_at) - epoch_us(s.requested_at) AS wait_micros
FROM search_requests s LEFT JOIN basket_requests b ON b.visitor_id = s.visitor_id AND route = 'stage'
     AND b.requested_at BETWEEN s.requested_at AND s.requested_at + INTERVAL 10 MINUTE
ORDER BY b.requested_at, basket_id
"""


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
