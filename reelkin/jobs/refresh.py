"""Incrementally update stored neighbor lists from new and revised listings, without a full rebuild.

A store has two tables, both keyed by film. ``tokens`` holds each film's token bag and its source revision.
``lists`` holds each film's neighbors in a single row, so an upsert replaces the entire list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelkin.jobs.outcome import Outcome
from reelkin.operators.bags import tokens_from_json_columns
from reelkin.operators.catalog import upsert_listings, current_listings
from reelkin.operators.neighbors import (
    find_all_neighbors,
    rename_film_keys,
    find_query_neighbors,
)
from reelkin.operators.ranking import LIST_LENGTH
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize
from reelkin.sources.stored import StoredTable

_TOKENS_SCHEMA = "key bigint, title string, tokens array<string>, revision struct<revised_at:timestamp_ntz, listing_id:bigint>"

# Entries store the negated score so that an ascending sort puts them in rank order.
_LISTS_SCHEMA = "key bigint, entries array<struct<cost:double, neighbor_title:string, neighbor_key:bigint>>"
_ENTRY_EXPR = "struct(-score AS cost, neighbor_title, neighbor_key) AS entry"


def build_neighbor_store(
    films: DataFrame,
    credits: DataFrame,
    listings: DataFrame,
    store_dir: str,
    k: int = LIST_LENGTH,
) -> Outcome:
    """Build the token and neighbor list tables from scratch, after upserting ``listings`` into the catalog."""
    tokens_table, lists_table = _get_store_tables(films.sparkSession, store_dir)
    bags = tokens_from_json_columns(upsert_listings(films, listings), credits)
    stored_bags = tokens_table.replace(
        bags.join(_select_revisions(current_listings(listings)), "key", "left")
    )
    entries = find_all_neighbors(stored_bags.drop("revision"), k).selectExpr(
        "key", _ENTRY_EXPR
    )
    return Outcome(
        _explode_neighbor_lists(
            lists_table.replace(_collect_neighbor_lists(entries, k))
        )
    )


def refresh_neighbor_store(
    credits: DataFrame, listings: DataFrame, store_dir: str, k: int = LIST_LENGTH
) -> Outcome:
    """Apply listings that are newer than the stored tokens, producing the same result as a full rebuild.

    Only changed lists are written. Tokens are written last, so a retry after an interruption detects the same changes
    and reapplies them idempotently. ``k`` must match the list length the store was built with.
    """
    tokens_table, lists_table = _get_store_tables(credits.sparkSession, store_dir)
    stored_bags = tokens_table.read()
    revised_bags = _get_updated_bags(stored_bags, credits, listings)
    changed_bags = revised_bags.where("changed").select("key", "title", "tokens")
    n_revised, n_changed = revised_bags.selectExpr(
        "count(*)", "count_if(changed)"
    ).first()
    if n_changed:
        unchanged_bags = stored_bags.drop("revision").join(
            changed_bags, "key", "left_anti"
        )
        lists_table.add(
            _compute_changed_lists(
                lists_table.read(),
                materialize(unchanged_bags),
                materialize(changed_bags),
                k,
            )
        )
    if n_revised:
        tokens_table.add(revised_bags.drop("changed"))
    return Outcome(
        _explode_neighbor_lists(lists_table.read()),
        {"revised_films": n_revised, "changed_films": n_changed},
    )


def _get_store_tables(
    spark: SparkSession, store_dir: str
) -> tuple[StoredTable, StoredTable]:
    return (
        StoredTable(spark, f"{store_dir}/tokens", _TOKENS_SCHEMA, ("key",)),
        StoredTable(spark, f"{store_dir}/lists", _LISTS_SCHEMA, ("key",)),
    )


def _select_revisions(listings: DataFrame) -> DataFrame:
    return listings.selectExpr(
        "id AS key", "struct(revised_at, listing_id) AS revision"
    )


def _get_updated_bags(
    stored_bags: DataFrame, credits: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return bags for listings newer than the stored revision, flagging title or token differences as ``changed``."""
    latest_listings = current_listings(listings)
    bags = tokens_from_json_columns(latest_listings, credits).join(
        _select_revisions(latest_listings), "key"
    )
    joined = bags.join(
        stored_bags.selectExpr("key", "struct(title, tokens, revision) AS old"),
        "key",
        "left",
    )
    updated_bags = joined.where("old.revision IS NULL OR revision > old.revision")
    return materialize(
        updated_bags.selectExpr(
            "* EXCEPT (old)",
            "NOT (title <=> old.title AND tokens <=> old.tokens) AS changed",
        )
    )


def _compute_changed_lists(
    old_lists: DataFrame, unchanged_bags: DataFrame, changed_bags: DataFrame, k: int
) -> DataFrame:
    """Return the neighbor lists that differ from ``old_lists`` after applying ``changed_bags`` to the catalog.

    For each unchanged film, entries for changed films are dropped and their new versions are merged in as candidates.
    Every film outside the old list ranks below its last entry, so the merged list is exact if its last entry ranks
    at least as high. Only lists that fail this check, and those of changed films, need a full catalog search.
    """
    old_entries = old_lists.selectExpr("key", "explode(entries) AS entry").withColumn(
        "neighbor_key", col("entry.neighbor_key")
    )
    retained_entries = join_spread(
        old_entries,
        changed_bags.selectExpr("key AS neighbor_key"),
        ["neighbor_key"],
        "left_anti",
    )
    candidate_entries = find_query_neighbors(
        unchanged_bags, changed_bags, k
    ).selectExpr("key", _ENTRY_EXPR)
    merged = _collect_neighbor_lists(
        candidate_entries.unionByName(retained_entries.drop("neighbor_key")), k
    )
    patched = (
        old_lists.toDF("key", "before")
        .join(changed_bags, "key", "left_anti")
        .join(merged, "key", "left")
    )
    is_exact_expr = f"coalesce(array_size(before), 0) < {k} OR (get(entries, {k - 1}) <= get(before, {k - 1})) IS TRUE"
    patched = materialize(
        patched.where("NOT entries <=> before").selectExpr(
            "key", "entries", f"{is_exact_expr} AS sound"
        )
    )
    query_bags = changed_bags.union(
        unchanged_bags.join(patched.where("NOT sound"), "key", "left_semi")
    )
    recomputed = _collect_neighbor_lists(
        find_query_neighbors(
            query_bags, unchanged_bags.union(changed_bags), k
        ).selectExpr("key", _ENTRY_EXPR),
        k,
    )
    return (
        patched.where("sound")
        .drop("sound")
        .union(query_bags.select("key").join(recomputed, "key", "left"))
    )


def _collect_neighbor_lists(entries: DataFrame, k: int) -> DataFrame:
    return entries.groupBy("key").agg(
        expr(f"slice(sort_array(collect_list(entry)), 1, {k}) AS entries")
    )


def _explode_neighbor_lists(neighbor_lists: DataFrame) -> DataFrame:
    neighbors = neighbor_lists.selectExpr(
        "key", "posexplode(entries) AS (pos, entry)"
    ).selectExpr(
        "key",
        "pos + 1 AS rank",
        "entry.neighbor_key",
        "entry.neighbor_title",
        "abs(entry.cost) AS score",
    )
    return rename_film_keys(neighbors)
