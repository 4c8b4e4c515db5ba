"""Schemas for the input tables, the source files and their embedded JSON arrays."""

# JSON arrays stored as strings in the catalog and credits tables.
CAST_LIST = "array<struct<cast_id:int, character:string, credit_id:string, gender:int, id:int, name:string, order:int>>"
CREW_LIST = "array<struct<credit_id:string, department:string, gender:int, id:int, job:string, name:string>>"
TAG_LIST = "array<struct<id:int, name:string>>"

# Pruned schemas for the same arrays, so the parser skips fields that scoring does not use.
NAME_LIST = "array<struct<name:string>>"
JOB_LIST = "array<struct<job:string, name:string>>"

_FILM_DETAIL_FIELDS = (
    "tagline string, keywords string, genres string, overview string, release_date date, runtime int, "
    "vote_average double, vote_count int"
)
_REQUEST_FIELDS = (
    "visitor_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz"
)

FILMS = f"id bigint, title string, poster string, {_FILM_DETAIL_FIELDS}"
FILM_CREDITS = "movie_id bigint, title string, cast_json string, crew_json string"
FILM_LISTINGS = f"listing_id bigint, id bigint, title string, {_FILM_DETAIL_FIELDS}, revised_at timestamp_ntz, delivered_at timestamp_ntz"
FILM_DOCS = (
    "doc_oid string, title string, genres array<string>, plot string, cast_names array<string>, "
    "directors array<string>, poster string, release_year int"
)
DOC_LINES = "line_id bigint, file_name string, line_text string"
PAIR_LINES = (
    "line_id bigint, file_name string, written_at timestamp_ntz, line_text string"
)
SEARCH_REQUESTS = f"search_id bigint, {_REQUEST_FIELDS}, query_text string, page_no int"
BASKET_REQUESTS = (
    f"basket_id bigint, {_REQUEST_FIELDS}, route string, titles array<string>"
)

# Score files and the pair table call the score cosine_similarity, although it is a plain dot product.
PAIR_SCHEMA = "title_i string, title_j string, cosine_similarity double"
STORED_PAIR_SCHEMA = f"{PAIR_SCHEMA}, loaded_at timestamp_ntz"

# Document store export format. The full schema adds the fields that scoring ignores.
DOCUMENT_SCHEMA = (
    "_id struct<`$oid`:string>, title string, genres array<string>, plot string, cast array<string>, "
    "directors array<string>"
)
FULL_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, poster string, release_year int"

CARD_COLUMNS = ("id", "title", "poster", "tagline")

TABLE_SCHEMAS = {
    "films": FILMS,
    "film_credits": FILM_CREDITS,
    "film_listings": FILM_LISTINGS,
    "film_docs": FILM_DOCS,
    "doc_lines": DOC_LINES,
    "stored_pairs": STORED_PAIR_SCHEMA,
    "pair_lines": PAIR_LINES,
    "search_requests": SEARCH_REQUESTS,
    "basket_requests": BASKET_REQUESTS,
}
