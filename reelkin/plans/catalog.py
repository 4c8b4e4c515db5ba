"""Queries that profile, join and update the catalogs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from reelkin.jobs.catalog import index_titles, ingest_document_lines, upsert_catalog
from reelkin.operators import catalog, credits, profiling, relational
from reelkin.operators.pair_store import PAIR_KEY
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import DEFAULT_SEEDS, DEFAULT_TITLE, create_table_copy
from reelkin.schemas import CARD_COLUMNS, DOCUMENT_SCHEMA
from reelkin.sources.deliveries import flatten_documents, nest_documents
from reelkin.sources.files import create_small_dataframe
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, read_tables

LOOKUP_TITLES = (
    *DEFAULT_SEEDS,
    "the glass orchard of tulmerin",
    "No Such Film",
    DEFAULT_TITLE,
)

ATTACH_CREDITS = """
SELECT f.id, f.title, f.keywords, f.genres, c.movie_id AS credits_id, c.title AS credits_title, c.cast_json, c.crew_json
FROM films f JOIN film_credits c ON f.id = c.movie_id
WHERE :title IS NULL OR f.title = :title
"""


def cards_for_titles(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = LOOKUP_TITLES
) -> DataFrame:
    """Return cards for all films whose title exactly matches one of ``titles``."""
    return relational.filter_in_list(
        read_table(spark, data_dir, "films"), "title", titles
    ).select(*CARD_COLUMNS)


CARDS_FOR_TITLES_SQL = f"SELECT id, title, poster, tagline FROM films WHERE title IN ({sql.quote_literals(LOOKUP_TITLES)})"


def cards_in_request_order(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = LOOKUP_TITLES
) -> DataFrame:
    """Return the film cards for each entry in ``titles``, with the entry's position."""
    requested_titles = create_small_dataframe(
        spark, enumerate(titles), "pos int, title string"
    )
    return (
        read_table(spark, data_dir, "films")
        .join(requested_titles, "title")
        .select("pos", *CARD_COLUMNS)
    )


CARDS_IN_REQUEST_ORDER_SQL = f"""
SELECT (n - 1)::INT AS pos, id, title, poster, tagline
FROM unnest([{sql.quote_literals(LOOKUP_TITLES)}]) WITH ORDINALITY AS asked(title, n) JOIN films USING (title)
"""


def requested_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards for all films whose title appears in any basket."""
    films, requests = read_tables(spark, data_dir, "films", "basket_requests")
    return relational.filter_in_list(
        films.select(*CARD_COLUMNS), "title", requests.select(explode("titles"))
    )


REQUESTED_CARDS_SQL = """
SELECT id, title, poster, tagline FROM films WHERE title IN (SELECT unnest(titles) FROM basket_requests)
"""


def credited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and title of each credits row, using the catalog's column names."""
    return relational.project_rename(
        read_table(spark, data_dir, "film_credits"),
        ["movie_id", "title"],
        {"movie_id": "id"},
    )


CREDITED_TITLES_SQL = "SELECT movie_id AS id, title FROM film_credits"


def conformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the documents to the nested schema used for scoring, then flatten them."""
    return flatten_documents(
        relational.conform_schema(
            nest_documents(read_table(spark, data_dir, "film_docs")), DOCUMENT_SCHEMA
        )
    )


CONFORMED_DOCUMENTS_SQL = (
    "SELECT doc_oid, title, genres, plot, cast_names, directors FROM film_docs"
)


def films_credits_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = ATTACH_CREDITS,
    tables: Sequence[str] = ("films", "film_credits"),
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over the named tables. The default joins films to credits, optionally filtered by ``title``."""
    views = {name: read_table(spark, data_dir, name) for name in tables}
    return relational.sql_over_views(
        spark, statement, views, {"title": None, **(args or {})}
    )


ATTACHED_CREDITS_SQL = """
SELECT id, f.title, keywords, genres, movie_id AS credits_id, c.title AS credits_title, cast_json, crew_json
FROM films f JOIN film_credits c ON id = movie_id
"""


def films_with_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join films to their credits rows on id, keeping all columns."""
    return catalog.join_on_id(*read_tables(spark, data_dir, "films", "film_credits"))


FILMS_WITH_CREDITS_SQL = """
SELECT f.*, movie_id AS credits_id, c.title AS credits_title, cast_json, crew_json
FROM films f JOIN film_credits c ON id = movie_id
"""


def catalog_title_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to documents on title, returning all candidate matches between the two catalogs."""
    listings, docs = read_tables(spark, data_dir, "film_listings", "film_docs")
    return catalog.join_on_title(
        listings.select("title", "listing_id", "id"),
        docs.select("title", "doc_oid", "poster"),
    )


CATALOG_TITLE_JOIN_SQL = "SELECT title, listing_id, id, doc_oid, poster FROM film_listings JOIN film_docs USING (title)"


def listings_with_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing per title that has a matching document, enriched with that document's poster."""
    return catalog.merge_catalogs(
        *read_tables(spark, data_dir, "film_listings", "film_docs")
    )


LISTINGS_WITH_POSTERS_SQL = """
SELECT l.*, poster
FROM (SELECT DISTINCT ON (title) * FROM film_listings ORDER BY listing_id DESC) l
JOIN (SELECT DISTINCT ON (title) * FROM film_docs ORDER BY doc_oid) d USING (title)
"""


def loose_title_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listing titles that have no exact match to documents, ignoring case and punctuation."""
    return catalog.match_normalized_titles(
        *read_tables(spark, data_dir, "film_listings", "film_docs")
    )


_NORMALIZED_TITLE_EXPR = rf"nullif(regexp_replace({sql.lowercase('title')}, '[^\pL\p{{Nd}}]', '', 'g'), '') AS loose"
LOOSE_TITLE_MERGE_SQL = f"""
SELECT l.title, count(d.doc_oid) AS n_docs, min(d.doc_oid) AS doc_oid, arg_min(d.title, d.doc_oid) AS doc_title,
       first(poster ORDER BY d.doc_oid) AS poster
FROM (SELECT DISTINCT title, {_NORMALIZED_TITLE_EXPR} FROM film_listings ANTI JOIN film_docs USING (title) WHERE title IS NOT NULL) l
LEFT JOIN (SELECT *, {_NORMALIZED_TITLE_EXPR} FROM film_docs) d USING (loose) GROUP BY l.title
"""


def docs_dedup_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by title and include each title's original document count."""
    return catalog.dedup_docs_by_title(read_table(spark, data_dir, "film_docs"))


DOCS_DEDUP_BY_TITLE_SQL = """
SELECT title, count(*) OVER (PARTITION BY title) AS n_docs, * EXCLUDE (title)
FROM film_docs QUALIFY doc_oid = min(doc_oid) OVER (PARTITION BY title)
"""


def last_listing_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing with the highest ``listing_id`` for each title, treating null titles as one group."""
    return relational.dedup_by_key(
        read_table(spark, data_dir, "film_listings"), ["title"], "listing_id DESC"
    )


LAST_LISTING_PER_TITLE_SQL = (
    "SELECT DISTINCT ON (title) * FROM film_listings ORDER BY listing_id DESC"
)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct rows and distinct titles in both source catalogs, before and after deduplication by title."""
    table_names = ("film_listings", "film_docs")
    return reduce(
        DataFrame.union,
        (
            profiling.profile_title_dedup(read_table(spark, data_dir, name), name)
            for name in table_names
        ),
    )


DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
               count([title]) AS n_titles, count(DISTINCT [title]) AS n_distinct_titles
        FROM (SELECT {select_clause} FROM {table}) t"""
    for table in ("film_listings", "film_docs")
    for stage, select_clause in (("before", "*"), ("after", "DISTINCT ON (title) *"))
)


def credits_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct rows, titles and distinct titles in the credits table."""
    return profiling.profile_duplicates(
        read_table(spark, data_dir, "film_credits"), "title"
    )


CREDITS_DUPLICATES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT c) AS n_distinct_rows, count([title]) AS n_keys,
       count(DISTINCT [title]) AS n_distinct_keys
FROM film_credits c
"""


def approx_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct row and title counts in the catalogs and pair table, as a cheap check for duplicate loads."""

    def profile_table(name: str) -> DataFrame:
        key_columns = PAIR_KEY if name == "stored_pairs" else ("title",)
        return profiling.sketch_duplicates(
            read_table(spark, data_dir, name), key_columns
        ).selectExpr(f"'{name}' AS source", "*")

    return reduce(
        DataFrame.union,
        map(
            profile_table,
            ("films", "film_credits", "film_listings", "film_docs", "stored_pairs"),
        ),
    )


def catalog_credits_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag films excluded from scoring for missing credits, orphaned credits and mismatched titles."""
    return credits.reconcile_credits(
        *read_tables(spark, data_dir, "films", "film_credits")
    )


CATALOG_CREDITS_RECONCILE_SQL = """
SELECT coalesce(f.id, movie_id) AS id, f.title, c.title AS credits_title, count(movie_id) AS n_credit_rows,
       CASE WHEN movie_id IS NULL THEN 'no_credits' WHEN f.id IS NULL THEN 'no_film'
            WHEN f.title IS DISTINCT FROM c.title THEN 'title_differs' ELSE 'ok' END AS status
FROM films f FULL JOIN film_credits c ON f.id = movie_id GROUP BY ALL
"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplier's new and revised listings into a stored copy of the catalog and return the result."""
    listings = read_table(spark, data_dir, "film_listings")
    return upsert_catalog(
        listings,
        create_table_copy(spark, data_dir, "films"),
        new_scratch_path(spark, "rejects"),
    ).rows


CATALOG_UPSERT_SQL = f"""
WITH {sql.CURRENT_LISTINGS_CTE}
SELECT *, 'kept' AS action FROM films ANTI JOIN current_listings USING (id)
UNION ALL BY NAME
SELECT l.* EXCLUDE (listing_id, revised_at, delivered_at), poster, if(f.id IS NULL, 'inserted', 'updated') AS action
FROM current_listings l LEFT JOIN films f ON f.id = l.id
"""


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an index that maps each catalog row to a numeric surrogate key."""
    return index_titles(
        read_table(spark, data_dir, "films"), new_scratch_path(spark, "title_index")
    ).rows


def doc_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected document lines separately and return each line's status and parsed fields."""
    return ingest_document_lines(
        read_table(spark, data_dir, "doc_lines"), new_scratch_path(spark, "documents")
    ).rows


DOC_LINES_INGEST_SQL = """
WITH checked AS (
  SELECT line_id, TRY_CAST(line_text AS JSON) AS raw,
         CASE WHEN json_type(raw) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
              WHEN json_type(raw, '/_id/$oid') = 'VARCHAR' THEN 'ok' ELSE 'no_id' END AS status,
         if(status = 'ok', raw, NULL) AS j
  FROM doc_lines)
SELECT line_id, status, j ->> '/_id/$oid' AS doc_oid, j ->> 'title' AS title,
       if(json_type(j, 'genres') = 'ARRAY', j ->> '$.genres[*]', NULL) AS genres, j ->> 'plot' AS plot,
       if(json_type(j, 'cast') = 'ARRAY', j ->> '$.cast[*]', NULL) AS cast_names,
       if(json_type(j, 'directors') = 'ARRAY', j ->> '$.directors[*]', NULL) AS directors
FROM checked
"""


def genre_decade_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage of the credits and posters needed for recommendations, by genre and decade."""
    return credits.compute_genre_coverage(
        *read_tables(spark, data_dir, "films", "film_credits")
    )


GENRE_DECADE_COVERAGE_SQL = f"""
SELECT genre, coalesce(floor(year(release_date) / 10) * 10, -1)::INT AS decade, count(*) AS n_films,
       count(*) FILTER (id IN (SELECT movie_id FROM film_credits)) AS n_with_credits, count(poster) AS n_with_poster
FROM (SELECT *, list_distinct([g FOR g IN {sql.spaceless(sql.names("genres"))} IF g <> '']) AS found FROM films),
     unnest(if(len(found) = 0, ['(none)'], found)) AS t(genre)
GROUP BY ALL
"""


def director_actor_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs with at least two films in common, using the full credits."""
    return credits.find_director_actor_teams(
        read_table(spark, data_dir, "film_credits")
    )


DIRECTOR_ACTOR_TEAMS_SQL = f"""
WITH directed AS (
  SELECT DISTINCT movie_id, unnest({sql.spaceless(sql.directors("crew_json"))}) AS director FROM film_credits),
acted AS (SELECT DISTINCT movie_id, unnest({sql.spaceless(sql.names("cast_json"))}) AS actor FROM film_credits),
careers AS (SELECT director, count(*) AS director_films FROM directed GROUP BY ALL)
SELECT director, actor, count(*) AS n_films, director_films
FROM directed JOIN acted USING (movie_id) JOIN careers USING (director)
WHERE director <> '' AND actor <> '' GROUP BY ALL HAVING n_films >= 2
"""


def title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit title matches between films and documents by their cast and director overlap."""
    return credits.audit_title_matches(
        *read_tables(spark, data_dir, "films", "film_credits", "film_docs")
    )


_FILM_PEOPLE_EXPR = sql.alphanumeric(
    f"{sql.names('cast_json')} || {sql.directors('crew_json')}"
)
TITLE_MATCH_AUDIT_SQL = f"""
WITH matches AS (
  SELECT id, doc_oid, f.title, list_distinct([p FOR p IN {_FILM_PEOPLE_EXPR} IF p <> '']) AS ours,
         list_distinct([p FOR p IN {sql.alphanumeric("list_concat(cast_names, directors)")} IF p <> '']) AS theirs
  FROM films f JOIN film_docs d ON f.title = d.title LEFT JOIN (SELECT DISTINCT * FROM film_credits) ON id = movie_id)
SELECT id, doc_oid, title, len(ours)::INT AS n_film_people, len(theirs)::INT AS n_doc_people,
       len(list_intersect(ours, theirs))::INT AS n_shared,
       CASE WHEN n_film_people = 0 OR n_doc_people = 0 THEN 'unknown' WHEN n_shared > 0 THEN 'same'
            ELSE 'different' END AS verdict
FROM matches
"""
