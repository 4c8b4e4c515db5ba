"""Bag-of-words features: each item's ``key``, ``title`` and ``tokens``, an array that preserves duplicates.

All fields share one token namespace, so a director who also acts is counted twice and a keyword can match a genre.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelkin.functions.json_text import parse_json_array
from reelkin.functions.tokens import (
    DIRECTOR,
    concat_tokens,
    first_n_names,
    first_n_strings,
    first_name_by_role,
    normalize_alnum,
    normalize_spaces,
    or_empty,
)
from reelkin.schemas import JOB_LIST, NAME_LIST

FILM_FIELDS = ("keywords", "cast", "director", "genres")
DOCUMENT_FIELDS = ("genres", "cast_names", "directors")


def film_names(
    films: DataFrame,
    credits: DataFrame,
    key: str = "id",
    n: int = 3,
    role: str = DIRECTOR,
) -> DataFrame:
    """Return the ``key``, ``title`` and the raw names selected from each field for every film with credits.

    Names are extracted before the join to avoid shuffling the large JSON strings.
    """
    credit_names = credits.select(
        col("movie_id").alias("id"),
        first_n_names(parse_json_array("cast_json", NAME_LIST), n).alias("cast"),
        or_empty(
            first_name_by_role(parse_json_array("crew_json", JOB_LIST), role)
        ).alias("director"),
    ).dropDuplicates(["id"])
    tags = films.select(
        "id",
        col(key).alias("key"),
        "title",
        first_n_names(parse_json_array("keywords", NAME_LIST), n).alias("keywords"),
        first_n_names(parse_json_array("genres", NAME_LIST), n).alias("genres"),
    )
    return tags.join(credit_names, "id").select("key", "title", *FILM_FIELDS)


def tokens_from_json_columns(
    films: DataFrame,
    credits: DataFrame,
    key: str = "id",
    n: int = 3,
    role: str = DIRECTOR,
) -> DataFrame:
    """Build film token bags from ``n`` keywords, ``n`` cast members, the first director and ``n`` genres.

    Spaces are removed from tokens. ``key`` must name a unique column of ``films``. Films without credits are dropped.
    """
    names = film_names(films, credits, key, n, role)
    return names.select(
        "key", "title", normalize_spaces(concat_tokens(*FILM_FIELDS)).alias("tokens")
    )


def tokens_from_arrays(docs: DataFrame, n: int = 5) -> DataFrame:
    """Build document token bags from ``n`` each of genres, cast and directors, keeping only ASCII alphanumerics."""
    names = concat_tokens(*(first_n_strings(field, n) for field in DOCUMENT_FIELDS))
    return docs.select(
        col("doc_oid").alias("key"), "title", normalize_alnum(names).alias("tokens")
    )


def postings(bags: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each bag into one row per distinct ``token`` with its term frequency ``tf``, without a shuffle.

    With ``keep_empty``, an empty bag produces one row with a null token.
    """
    terms = "transform(array_distinct(tokens), t -> struct(t, size(tokens) - size(array_remove(tokens, t))))"
    generator = "inline_outer" if keep_empty else "inline"
    return bags.selectExpr("*", f"{generator}({terms}) AS (token, tf)").drop("tokens")
