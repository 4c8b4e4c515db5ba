"""Catalog search queries. The reference SQL is valid for regex patterns that behave the same in Java and DuckDB."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.serving import run_document_searches, answer_searches
from reelkin.operators import search
from reelkin.operators.ranking import PAGE_SIZE, paginate
from reelkin.schemas import CARD_COLUMNS
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, read_tables

DEFAULT_PATTERN = "the"

_MATCHES_CTES = """
patterns AS MATERIALIZED (
  SELECT query_text FROM (SELECT DISTINCT query_text FROM search_requests)
  WHERE TRY(regexp_matches('', query_text)) IS NOT NULL),
matches AS (
  SELECT query_text, id, title, poster, tagline, row_number() OVER (PARTITION BY query_text ORDER BY id) - 1 AS n,
         count(*) OVER (PARTITION BY query_text) AS total
  FROM patterns JOIN films ON regexp_matches(title, query_text, 'i'))"""


def _build_first_page_sql(predicate: str) -> str:
    return f"""
SELECT id, title, poster, tagline, row_number() OVER (ORDER BY id)::INT AS slot, -1 AS prev_page,
       if(count(*) OVER () > 12, 1, -1) AS next_page
FROM films WHERE {predicate} QUALIFY slot <= 12"""


def matching_cards(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the cards for all films whose title matches ``pattern``."""
    return search.filter_regex(
        read_table(spark, data_dir, "films"), "title", pattern
    ).select(*CARD_COLUMNS)


MATCHING_CARDS_SQL = f"SELECT id, title, poster, tagline FROM films WHERE title ILIKE '%{DEFAULT_PATTERN}%'"


def matching_documents(
    spark: SparkSession, data_dir: str, pattern: str = r"\bwar\b"
) -> DataFrame:
    """Return all documents whose title, cast, genres, plot or directors match ``pattern``."""
    docs = read_table(spark, data_dir, "film_docs")
    return search.filter_regex_any_field(
        docs, search.DOCUMENT_SEARCH_FIELDS, pattern
    ).select("doc_oid", "title")


MATCHING_DOCUMENTS_SQL = r"""
SELECT DISTINCT doc_oid, title FROM film_docs,
       unnest(list_concat([title, plot], cast_names, genres, directors)) AS t(text)
WHERE regexp_matches(text, '\bwar\b', 'i')
"""


def catalog_page(
    spark: SparkSession, data_dir: str, page: int = 0, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of cards from the full catalog, ordered by ID."""
    return paginate(
        read_table(spark, data_dir, "films").select(*CARD_COLUMNS), "id", page, size
    )


CATALOG_PAGE_SQL = _build_first_page_sql("true")


def search_page(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    page: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of cards for films whose title matches ``pattern``."""
    return search.search_catalog(
        read_table(spark, data_dir, "films"), pattern, page, size
    )


SEARCH_PAGE_SQL = _build_first_page_sql(f"title ILIKE '%{DEFAULT_PATTERN}%'")


def title_search(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the requested page of cards for each logged title search, with previous and next page numbers."""
    tables = read_tables(spark, data_dir, "search_requests", "films")
    return answer_searches(
        *tables, output_dir or new_scratch_path(spark, "searches"), page_size
    ).rows


TITLE_SEARCH_SQL = f"""
WITH {_MATCHES_CTES}, searches AS (SELECT DISTINCT search_id, query_text, coalesce(page_no, 0) AS page FROM search_requests)
SELECT search_id, (n % 12 + 1)::INT AS slot, id, title, poster, tagline, page - 1 AS prev_page,
       if(total > (page + 1) * 12, page + 1, -1) AS next_page
FROM searches s JOIN matches m ON s.query_text = m.query_text AND n // 12 = page
"""


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and matching titles per pattern, to identify invalid and zero-result searches."""
    return search.count_search_hits(
        *read_tables(spark, data_dir, "search_requests", "films")
    )


SEARCH_HIT_COUNTS_SQL = f"""
WITH {_MATCHES_CTES},
hits AS (SELECT query_text, count(id) AS n_hits FROM patterns LEFT JOIN matches USING (query_text) GROUP BY query_text)
SELECT query_text, count(DISTINCT search_id) AS n_searches,
       CASE WHEN n_hits IS NULL THEN 'invalid' WHEN n_hits = 0 THEN 'no_hits' ELSE 'ok' END AS status,
       n_hits, ceil(n_hits / 12)::BIGINT AS n_pages
FROM search_requests LEFT JOIN hits USING (query_text) WHERE query_text IS NOT NULL GROUP BY ALL
"""


def any_field_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first 10 documents that match each logged pattern in their title, cast, genres, plot or directors."""
    tables = read_tables(spark, data_dir, "search_requests", "film_docs")
    return run_document_searches(
        *tables, output_dir or new_scratch_path(spark, "searches")
    ).rows
