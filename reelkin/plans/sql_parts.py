"""Shared fragments of the DuckDB reference SQL that defines expected query results. Favors clarity over speed."""

from collections.abc import Iterable


def quote_literals(values: Iterable[str]) -> str:
    """Format values as escaped, comma-separated SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def entries(json_expr: str) -> str:
    """Return SQL that parses a JSON array string into a list of entries."""
    return (
        f"CASE TRY(json_type({json_expr})) WHEN 'ARRAY' THEN json_extract({json_expr}, '$[*]') "
        f"WHEN 'OBJECT' THEN [{json_expr}::JSON] ELSE [] END"
    )


def names(json_expr: str) -> str:
    """Return SQL that extracts the ``name`` field from each entry of a JSON array."""
    return f"[e ->> 'name' FOR e IN {entries(json_expr)}]"


def directors(json_expr: str) -> str:
    """Return SQL that extracts director names from a JSON array of crew entries."""
    return f"[e ->> 'name' FOR e IN {entries(json_expr)} IF (e ->> 'job') = 'Director']"


def first(list_expr: str, n: int) -> str:
    """Return SQL that selects the first ``n`` non-null, non-empty strings from a list."""
    return f"coalesce([s FOR s IN {list_expr} IF s <> ''][:{n}], [])"


def lowercase(string_expr: str) -> str:
    """Return SQL that lowercases a string, handling two Unicode cases DuckDB omits: dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({string_expr}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def spaceless(list_expr: str) -> str:
    """Return SQL that removes spaces from each string in a list and lowercases it."""
    normalized_expr = lowercase("replace(n, ' ', '')")
    return f"coalesce([{normalized_expr} FOR n IN {list_expr}], [])"


def alphanumeric(list_expr: str) -> str:
    """Return SQL that keeps only ASCII letters and digits from each string in a list and lowercases them."""
    return f"coalesce([lower(regexp_replace(n, '[^a-zA-Z0-9]', '', 'g')) FOR n IN {list_expr}], [])"


FIRST_DIRECTOR_EXPR = f"[d FOR d IN {directors('crew_json')}[:1] IF d IS NOT NULL]"

_POSTINGS_CTES = """
postings AS (SELECT key, title, token, count(*) AS tf FROM bags, unnest(tokens) AS t(token) GROUP BY ALL),
dots AS (
  SELECT a.key, b.key AS other, sum(a.tf * b.tf) AS dot FROM postings a JOIN postings b USING (token) GROUP BY ALL),
scores AS (
  SELECT a.key, a.title, b.key AS other, b.title AS other_title, coalesce(dot, 0)::DOUBLE AS score
  FROM bags a JOIN bags b ON a.title <> b.title LEFT JOIN dots d ON d.key = a.key AND d.other = b.key)"""


def build_film_scores_ctes(films_table: str = "films", key_col: str = "id") -> str:
    """Build the ``bags``, ``postings``, ``dots`` and ``scores`` CTEs. ``scores`` has every ordered pair of titles."""
    return f"""
film_names AS (
  SELECT f.{key_col} AS key, f.title, {first(names("keywords"), 3)} AS keywords, {first(names("cast_json"), 3)} AS actors,
         {FIRST_DIRECTOR_EXPR} AS director, {first(names("genres"), 3)} AS genres
  FROM {films_table} f JOIN (SELECT DISTINCT * FROM film_credits) ON id = movie_id),
bags AS (SELECT key, title, {spaceless("keywords || actors || director || genres")} AS tokens FROM film_names),
{_POSTINGS_CTES}"""


FILM_SCORES_CTES = build_film_scores_ctes()

_DOC_NAMES_EXPR = " || ".join(
    first(field, 5) for field in ("genres", "cast_names", "directors")
)
DOC_SCORES_CTES = f"bags AS (SELECT doc_oid AS key, title, {alphanumeric(_DOC_NAMES_EXPR)} AS tokens FROM film_docs), {_POSTINGS_CTES}"

CURRENT_LISTINGS_CTE = """
current_listings AS (
  SELECT * FROM film_listings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, listing_id DESC) = 1)"""

SEED_BASKETS_CTE = """
baskets AS (
  SELECT DISTINCT basket_id, requested_at, [t FOR t IN titles IF t <> ''] AS seeds
  FROM basket_requests WHERE route = 'generate' AND len(seeds) BETWEEN 1 AND 3)"""

BASKET_EDGES_CTES = """
seeds AS (SELECT DISTINCT basket_id, seeds, unnest(seeds) AS seed FROM baskets),
directed AS (
  SELECT title_i AS seed, title_j AS title, cosine_similarity AS score FROM stored_pairs
  UNION ALL SELECT title_j, title_i, cosine_similarity FROM stored_pairs),
edges AS (
  SELECT basket_id, seed, title, score, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, title, seed) AS n
  FROM seeds JOIN directed USING (seed) WHERE NOT list_contains(seeds, title)),
candidates AS (
  SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY min(n))::INT AS rank, title,
         max(score) AS best_score, arg_min(seed, n) AS best_seed, min(n) AS first_n
  FROM edges GROUP BY basket_id, title QUALIFY rank <= 12),
merged AS (
  SELECT basket_id, e.title, min(score) AS score
  FROM edges e LEFT JOIN (FROM candidates WHERE rank = 12) USING (basket_id)
  WHERE first_n IS NULL OR n <= first_n GROUP BY ALL)"""

PARSED_PAIR_LINES_CTE = """
parsed AS (
  SELECT line_id, file_name, written_at, j ->> 'title_i' AS title_i, j ->> 'title_j' AS title_j,
         TRY_CAST(j ->> 'cosine_similarity' AS DOUBLE) AS score,
         coalesce(json_type(j, 'title_i') = 'VARCHAR' AND json_type(j, 'title_j') = 'VARCHAR'
                  AND json_type(j, 'cosine_similarity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS good
  FROM (SELECT *, TRY_CAST(line_text AS JSON) AS j FROM pair_lines))"""
