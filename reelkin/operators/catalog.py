"""Joining, merging and updating the film catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
)

from reelkin.operators.relational import dedup_by_key
from reelkin.operators.skew import join_spread, join_tiled

NEWEST_LISTING = "revised_at DESC, listing_id DESC"


def join_on_id(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Join films to credits on film id, renaming the credits' id and title to ``credits_id`` and ``credits_title``."""
    renamed = credits.withColumnsRenamed(
        {"movie_id": "credits_id", "title": "credits_title"}
    )
    joined = join_spread(renamed.withColumn("id", col("credits_id")), films, ["id"])
    return joined.select(*films.columns, *renamed.columns)


def join_on_title(left: DataFrame, right: DataFrame, key: str = "title") -> DataFrame:
    """Join many-to-many on exact title. Skewed keys, such as placeholder titles, are split across tasks."""
    return join_tiled(left, right, [key])


def join_dedup_enrich(
    base: DataFrame,
    extra: DataFrame,
    key: str = "title",
    columns: Sequence[str] = ("poster",),
    base_order: str | None = None,
    extra_order: str | None = None,
) -> DataFrame:
    """Deduplicate both tables by ``key`` and inner join them, enriching ``base`` with ``columns`` from ``extra``."""
    lookup = dedup_by_key(extra, [key], extra_order).select(key, *columns)
    return (
        dedup_by_key(base, [key], base_order)
        .join(lookup, key)
        .select(*base.columns, *columns)
    )


def merge_catalogs(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner join on title, keeping the listing with the highest ``listing_id`` and the lowest ``doc_oid``'s poster."""
    return join_dedup_enrich(
        listings, docs, base_order="listing_id DESC", extra_order="doc_oid"
    )


def dedup_docs_by_title(docs: DataFrame) -> DataFrame:
    """Keep the document with the lowest ``doc_oid`` per title (including null) and add the count as ``n_docs``."""
    document = struct(*(name for name in docs.columns if name != "title"))
    deduped = docs.groupBy("title").agg(
        count("*").alias("n_docs"), min_by(document, "doc_oid").alias("document")
    )
    return deduped.select("title", "n_docs", "document.*")


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest revision for each non-null film id, breaking ties by highest ``listing_id``."""
    return dedup_by_key(listings.where("id IS NOT NULL"), ["id"], NEWEST_LISTING)


def upsert_listings(films: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each film's latest listing into the catalog, overwriting all shared columns, even with nulls.

    ``action`` indicates whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    update_columns = [
        name for name in films.columns if name in listings.columns and name != "id"
    ]
    updates = current_listings(listings).select(
        "id", struct(*update_columns).alias("listing")
    )
    merged = films.withColumn("known", lit(True)).join(updates, "id", "full")
    return merged.selectExpr(
        *(
            (
                f"if(listing IS NULL, {c}, listing.{c}) AS {c}"
                if c in update_columns
                else c
            )
            for c in films.columns
        ),
        "CASE WHEN listing IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS action",
    )


def match_normalized_titles(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Match listing titles that have no exact match to documents, ignoring case and punctuation.

    Returns the match count ``n_docs`` and the ``doc_oid``, ``doc_title`` and ``poster`` of the lowest-id match.
    """
    normalized_title = regexp_replace(lower("title"), r"[^\p{L}\p{Nd}]", "").alias(
        "loose"
    )
    titles = listings.select("title").where("title IS NOT NULL").distinct()
    unmatched = titles.join(
        docs.select("title").distinct(), "title", "left_anti"
    ).select("title", normalized_title)
    doc_groups = (
        docs.select(
            normalized_title,
            expr("struct(doc_oid, title AS doc_title, poster) AS document"),
        )
        .where("loose <> ''")
        .groupBy("loose")
        .agg(count("*").alias("n_docs"), F.min("document").alias("document"))
    )
    matched = join_spread(unmatched, doc_groups, ["loose"], "left")
    return matched.selectExpr("title", "coalesce(n_docs, 0) AS n_docs", "document.*")
