"""Propagation of film title changes to a pair table, which identifies films only by title."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.operators.catalog import current_listings
from reelkin.operators.pair_store import PAIR_KEY
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize


def find_title_changes(films: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``id``, ``title`` and ``new_title`` for each film whose current listing has a different title.

    A title can be renamed only if all its films map to the same new title. In that case ``obstacle`` is null;
    otherwise it is ``no_old_title``, ``no_new_title`` or ``films_disagree``.
    """
    latest_listings = current_listings(
        listings.select("id", "title", "revised_at", "listing_id")
    )
    joined = films.select("id", "title").join(
        latest_listings.selectExpr("id", "struct(title) AS listing"), "id", "left"
    )
    film_titles = materialize(
        joined.selectExpr(
            "id", "title", "if(listing IS NULL, title, listing.title) AS new_title"
        )
    )
    is_consistent_expr = (
        "count(new_title) = count(*) AND min(new_title) = max(new_title) AS agreed"
    )
    title_flags = film_titles.groupBy("title").agg(
        expr(is_consistent_expr), expr("any(NOT new_title <=> title) AS changed")
    )
    return join_spread(
        film_titles.where("NOT new_title <=> title"),
        title_flags.where("changed"),
        ["title"],
        "left",
    ).selectExpr(
        "id",
        "title",
        "new_title",
        "CASE WHEN title IS NULL THEN 'no_old_title' WHEN new_title IS NULL THEN 'no_new_title' "
        "WHEN NOT agreed THEN 'films_disagree' END AS obstacle",
    )


def rename_titles(pairs: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each ``title`` in ``renames`` with its ``new_title`` once, so renames never chain and titles can swap.

    All rows are preserved. Updated rows are flagged as ``renamed`` and reordered so the lower title comes first.
    """
    renames = materialize(renames.select("title", "new_title").distinct())
    for title_col in PAIR_KEY:
        pairs = join_spread(
            pairs, renames.toDF(title_col, f"new_{title_col}"), [title_col], "left"
        )
    is_renamed_expr = "coalesce(new_title_i, new_title_j) IS NOT NULL"
    title_exprs = "coalesce(new_title_i, title_i), coalesce(new_title_j, title_j)"
    return pairs.selectExpr(
        f"if({is_renamed_expr}, least({title_exprs}), title_i) AS title_i",
        f"if({is_renamed_expr}, greatest({title_exprs}), title_j) AS title_j",
        "* EXCEPT (title_i, title_j, new_title_i, new_title_j)",
        f"{is_renamed_expr} AS renamed",
    )
