"""Queries for each feature extraction step: JSON parsing, tokenization, vocabulary fitting and count vectorization."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions import tokens
from reelkin.functions.json_text import parse_json_array
from reelkin.jobs.scoring import store_vocabulary
from reelkin.operators import vocabulary
from reelkin.operators.bags import DOCUMENT_FIELDS, film_names
from reelkin.operators.credits import unpack_credits, unpack_tags
from reelkin.plans import sql_parts as sql
from reelkin.plans.inputs import load_doc_bags, load_film_bags
from reelkin.schemas import JOB_LIST, NAME_LIST
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table, read_tables


def credit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cast and crew JSON into a typed table with one row per credit."""
    return unpack_credits(read_table(spark, data_dir, "film_credits"))


def _extract_json_int(field: str) -> str:
    return f"if(json_type(e, '{field}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(e ->> '{field}' AS INT), NULL)"


CREDIT_ENTRIES_SQL = f"""
WITH lists AS (
  SELECT movie_id, 'cast' AS section, cast_json AS list FROM film_credits
  UNION SELECT movie_id, 'crew', crew_json FROM film_credits)
SELECT movie_id, section, (n - 1)::INT AS pos, e ->> 'credit_id' AS credit_id, {_extract_json_int("id")} AS person_id,
       e ->> 'name' AS name, {_extract_json_int("gender")} AS gender,
       if(section = 'cast', {_extract_json_int("cast_id")}, NULL) AS cast_id,
       if(section = 'cast', e ->> 'character', NULL) AS character_name,
       if(section = 'cast', {_extract_json_int("order")}, NULL) AS cast_order,
       if(section = 'crew', e ->> 'department', NULL) AS department, if(section = 'crew', e ->> 'job', NULL) AS job
FROM lists, unnest({sql.entries("list")}) WITH ORDINALITY AS t(e, n) WHERE json_type(e) <> 'NULL'
"""


def film_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the keyword and genre JSON into rows, flagging the tags used for scoring."""
    return unpack_tags(read_table(spark, data_dir, "films"))


FILM_TAGS_SQL = f"""
WITH lists AS (SELECT id, 'keyword' AS kind, keywords AS list FROM films UNION SELECT id, 'genre', genres FROM films),
tags AS (
  SELECT id, kind, (n - 1)::INT AS pos, {_extract_json_int("id")} AS tag_id, e ->> 'name' AS name
  FROM lists, unnest({sql.entries("list")}) WITH ORDINALITY AS t(e, n) WHERE json_type(e) <> 'NULL')
SELECT *, coalesce(name, '') <> '' AND count(nullif(name, '')) OVER (PARTITION BY id, kind ORDER BY pos) <= 3 AS used
FROM tags
"""


def first_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first director in each credits row as a single-element array, or null if there is none."""
    director = tokens.first_name_by_role(parse_json_array("crew_json", JOB_LIST))
    return read_table(spark, data_dir, "film_credits").select(
        "movie_id", director.alias("director")
    )


FIRST_DIRECTORS_SQL = f"SELECT movie_id, nullif({sql.FIRST_DIRECTOR_EXPR}, []) AS director FROM film_credits"


def leading_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three non-empty cast names in each credits row."""
    names = tokens.first_n_names(parse_json_array("cast_json", NAME_LIST))
    return read_table(spark, data_dir, "film_credits").select(
        "movie_id", names.alias("names")
    )


LEADING_CAST_SQL = f"SELECT movie_id, {sql.first(sql.names('cast_json'), 3)} AS names FROM film_credits"


def leading_doc_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five non-empty cast names in each document."""
    return read_table(spark, data_dir, "film_docs").select(
        "doc_oid", tokens.first_n_strings("cast_names").alias("names")
    )


LEADING_DOC_CAST_SQL = (
    f"SELECT doc_oid, {sql.first('cast_names', 5)} AS names FROM film_docs"
)


def cleaned_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keywords for each film, lowercased and with spaces removed."""
    normalized_keywords = tokens.normalize_spaces(
        parse_json_array("keywords", NAME_LIST)["name"]
    )
    return read_table(spark, data_dir, "films").select(
        "id", normalized_keywords.alias("tokens")
    )


CLEANED_KEYWORDS_SQL = (
    f"SELECT id, {sql.spaceless(sql.names('keywords'))} AS tokens FROM films"
)


def cleaned_doc_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cast names for each document, normalized to lowercase ASCII letters and digits."""
    return read_table(spark, data_dir, "film_docs").select(
        "doc_oid", tokens.normalize_alnum("cast_names").alias("tokens")
    )


CLEANED_DOC_CAST_SQL = (
    f"SELECT doc_oid, {sql.alphanumeric('cast_names')} AS tokens FROM film_docs"
)


def all_doc_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's genres, cast and directors into one array."""
    return read_table(spark, data_dir, "film_docs").select(
        "doc_oid", tokens.concat_tokens(*DOCUMENT_FIELDS).alias("names")
    )


ALL_DOC_NAMES_SQL = "SELECT doc_oid, coalesce(list_concat(genres, cast_names, directors), []) AS names FROM film_docs"


def film_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword, cast, director and genre tokens for each film that has credits."""
    return load_film_bags(spark, data_dir).withColumnRenamed("key", "id")


FILM_TOKENS_SQL = (
    f"WITH {sql.FILM_SCORES_CTES} SELECT key AS id, title, tokens FROM bags"
)


def doc_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre, cast and director tokens for each document."""
    return load_doc_bags(spark, data_dir).withColumnRenamed("key", "doc_oid")


DOC_TOKENS_SQL = (
    f"WITH {sql.DOC_SCORES_CTES} SELECT key AS doc_oid, title, tokens FROM bags"
)


def token_vocabulary(
    spark: SparkSession, data_dir: str, size: int = vocabulary.VOCABULARY_SIZE
) -> DataFrame:
    """Write and return the film token vocabulary, indexed by descending frequency."""
    films, credits = read_tables(spark, data_dir, "films", "film_credits")
    return store_vocabulary(
        films, credits, new_scratch_path(spark, "vocabulary"), size
    ).rows


_VOCABULARY_CTE = f"""
vocabulary AS (
  SELECT token, sum(tf)::BIGINT AS term_count, count(*) AS doc_count,
         (row_number() OVER (ORDER BY term_count DESC, token) - 1)::INT AS token_index
  FROM postings GROUP BY token QUALIFY token_index < {vocabulary.VOCABULARY_SIZE})"""
TOKEN_VOCABULARY_SQL = (
    f"WITH {sql.FILM_SCORES_CTES}, {_VOCABULARY_CTE} SELECT * FROM vocabulary"
)


def film_count_vectors(
    spark: SparkSession, data_dir: str, size: int = vocabulary.VOCABULARY_SIZE
) -> DataFrame:
    """Encode each film's tokens as a sparse count vector over the fitted vocabulary."""
    bags = materialize(load_film_bags(spark, data_dir))
    return vocabulary.sparse_vectors(
        bags, vocabulary.fit_vocabulary(bags, size)
    ).withColumnRenamed("key", "id")


FILM_COUNT_VECTORS_SQL = f"""
WITH {sql.FILM_SCORES_CTES}, {_VOCABULARY_CTE},
vectors AS (
  SELECT key, list(token_index ORDER BY token_index) AS indices, list(tf::INT ORDER BY token_index) AS counts
  FROM postings JOIN vocabulary USING (token) GROUP BY key)
SELECT key AS id, (SELECT count(*)::INT FROM vocabulary) AS vector_size, coalesce(indices, []) AS indices,
       coalesce(counts, []) AS counts
FROM bags LEFT JOIN vectors USING (key)
"""


def doc_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document count vectors in long format, with one row per document and vocabulary token."""
    bags = materialize(load_doc_bags(spark, data_dir))
    counts = vocabulary.count_vectorize(bags, vocabulary.fit_vocabulary(bags))
    return counts.selectExpr("key AS doc_oid", "token", "token_index", "tf")


DOC_TOKEN_COUNTS_SQL = f"""
WITH {sql.DOC_SCORES_CTES}, {_VOCABULARY_CTE}
SELECT key AS doc_oid, token, token_index, tf::INT AS tf FROM postings JOIN vocabulary USING (token)
"""


def token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens where different spellings or fields collide after normalization, which inflates scores."""
    return vocabulary.colliding_tokens(
        film_names(*read_tables(spark, data_dir, "films", "film_credits"))
    )


TOKEN_COLLISIONS_SQL = f"""
WITH {sql.FILM_SCORES_CTES},
fields AS (UNPIVOT film_names ON keywords, actors AS 'cast', director, genres INTO NAME field VALUE list),
uses AS (SELECT key, field, unnest(list) AS spelling, unnest({sql.spaceless("list")}) AS token FROM fields)
SELECT token, list_sort(list(DISTINCT field)) AS fields, count(DISTINCT spelling) AS n_spellings,
       count(DISTINCT key) AS n_films
FROM uses GROUP BY token HAVING count(DISTINCT field) > 1 OR n_spellings > 1
"""


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, min_doc_fraction: float = 0.01
) -> DataFrame:
    """Return tokens with high document frequency, which are weak similarity signals. Counts cover all documents."""
    return vocabulary.frequent_tokens(
        load_doc_bags(spark, data_dir), min_doc_fraction
    ).withColumnRenamed("doc_count", "est_docs")
