"""Validation and statistics for baskets, each a ``basket_id`` and the ``titles`` that a visitor submitted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, expr, when

from reelkin.functions.baskets import check_basket_size, without_blanks
from reelkin.operators.skew import join_spread, join_tiled, materialize_if_large
from reelkin.schemas import CARD_COLUMNS
from reelkin.sources.scratch import materialize

STAGE_ROUTE = "stage"
GENERATE_ROUTE = "generate"


def get_baskets_for_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the logged baskets for a route, deduplicated by ``basket_id``. Supports streaming DataFrames."""
    return requests.where(col("route") == route).dropDuplicates(["basket_id"])


def get_seeded_baskets(baskets: DataFrame) -> DataFrame:
    """Keep baskets with one to three non-blank titles, and replace ``titles`` with the deduplicated ``seeds``."""
    valid_baskets = baskets.where(check_basket_size("titles", drop_blank=True) == "ok")
    return valid_baskets.withColumn(
        "seeds", array_distinct(without_blanks("titles"))
    ).drop("titles")


def get_skipped_baskets(baskets: DataFrame) -> DataFrame:
    """Return the baskets that :func:`get_seeded_baskets` drops, with the ``reason``: ``too_many`` or ``empty``."""
    reason = check_basket_size("titles", drop_blank=True).alias("reason")
    return baskets.select("basket_id", "titles", reason).where("reason <> 'ok'")


def get_requested_seeds(requests: DataFrame) -> DataFrame:
    """Return the valid recommendation requests from the log, with their ``seeds``."""
    return get_seeded_baskets(get_baskets_for_route(requests, GENERATE_ROUTE))


def basket_entries(baskets: DataFrame) -> DataFrame:
    """Explode baskets into ``basket_id``, zero-based ``pos`` and ``title``. Null titles become empty strings."""
    entries = baskets.selectExpr("basket_id", "posexplode(titles) AS (pos, title)")
    return entries.fillna("", ["title"])


def find_missing_entries(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the basket entries with no exact title match in the catalog."""
    missing_entries = join_spread(
        basket_entries(baskets),
        catalog.select("title").distinct(),
        ["title"],
        "left_anti",
    )
    return missing_entries.select("basket_id", "pos", "title")


def list_missing_titles(missing_entries: DataFrame) -> DataFrame:
    """Aggregate each basket's missing titles into the comma-separated ``missing`` column, in request order."""
    return missing_entries.groupBy("basket_id").agg(
        expr("listagg(title, ',') WITHIN GROUP (ORDER BY pos) AS missing")
    )


def validate_basket(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``status``, ``n_titles``, ``n_found`` and ``missing`` to each basket.

    In order of precedence, the status is ``too_many``, ``empty``, ``unknown_title`` or ``ok``. ``n_found`` counts the
    catalog rows matching the basket's titles. It is null for baskets of invalid size, which skip the lookup.
    """
    title_counts = catalog.groupBy("title").agg(count("*").alias("bearers"))
    entries = baskets.withColumn("size_check", check_basket_size("titles")).selectExpr(
        "*",
        "posexplode_outer(if(size_check = 'ok', transform(titles, t -> coalesce(t, '')), NULL)) AS (pos, title)",
    )
    basket_matches = (
        join_spread(entries, title_counts, ["title"], "left")
        .groupBy(*baskets.columns, "size_check")
        .agg(
            expr(
                "collect_set(struct(title, coalesce(bearers, 0) AS bearers)).bearers AS bearers"
            ),
            expr(
                "listagg(if(bearers IS NULL, title, NULL), ',') WITHIN GROUP (ORDER BY pos) AS missing"
            ),
        )
    )
    return basket_matches.selectExpr(
        *baskets.columns,
        "if(missing IS NULL, size_check, 'unknown_title') AS status",
        "array_size(titles) AS n_titles",
        "if(size_check = 'ok', aggregate(bearers, 0L, (total, n) -> total + n), NULL) AS n_found",
        "missing",
    )


def get_staged_cards(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each valid basket, return the card columns of every catalog row that matches one of its titles."""
    valid_baskets = validate_basket(
        baskets.select("basket_id", "titles"), catalog
    ).where("status = 'ok'")
    titles = valid_baskets.selectExpr(
        "basket_id",
        "explode(array_distinct(transform(titles, t -> coalesce(t, '')))) AS title",
    )
    return join_tiled(
        materialize_if_large(titles), catalog.select(*CARD_COLUMNS), ["title"]
    ).select("basket_id", *CARD_COLUMNS)


def add_request_status(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``status`` to deduplicated requests. Only ``stage`` checks the catalog; only ``generate`` drops blanks."""
    stage_requests = validate_basket(
        requests.where(col("route") == STAGE_ROUTE), catalog
    ).select(*requests.columns, "status")
    titles = when(col("route") == GENERATE_ROUTE, without_blanks("titles")).otherwise(
        col("titles")
    )
    return stage_requests.unionByName(
        requests.where(col("route") != STAGE_ROUTE).withColumn(
            "status", check_basket_size(titles)
        )
    )


def generate_seed_pairs(baskets: DataFrame) -> DataFrame:
    """Explode seeded baskets into one row per unordered seed pair, at most three per basket."""
    exploded = baskets.selectExpr("*", "explode(seeds) AS title_i")
    return exploded.selectExpr("* EXCEPT (seeds)", "explode(seeds) AS title_j").where(
        "title_i < title_j"
    )


def find_frequent_seed_pairs(baskets: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return the seed pairs that co-occur in at least ``min_baskets`` seeded baskets, with counts and ``lift``."""
    baskets = materialize(baskets.select("seeds"))
    seed_counts = baskets.selectExpr("explode(seeds) AS title").groupBy("title").count()
    pairs = (
        generate_seed_pairs(baskets)
        .groupBy("title_i", "title_j")
        .agg(count("*").alias("n_both"))
    )
    pairs = materialize_if_large(pairs.where(col("n_both") >= min_baskets))
    for suffix in "ij":
        pairs = join_spread(
            pairs,
            seed_counts.toDF(f"title_{suffix}", f"n_{suffix}"),
            [f"title_{suffix}"],
        )
    lift = f"double(n_both) * {baskets.count()} / (double(n_i) * n_j) AS lift"
    return pairs.selectExpr("title_i", "title_j", "n_both", "n_i", "n_j", lift)


def find_unknown_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the non-blank requested titles missing from the catalog, with their basket count ``n_baskets``."""
    baskets = requests.select("basket_id", "titles").dropDuplicates(["basket_id"])
    cleaned_baskets = baskets.select(
        "basket_id", array_distinct(without_blanks("titles")).alias("titles")
    )
    return (
        find_missing_entries(cleaned_baskets, catalog)
        .groupBy("title")
        .agg(count("*").alias("n_baskets"))
    )
