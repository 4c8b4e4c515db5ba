"""Sessionization and as-of joins over request logs. Logs are bucketed by time first to avoid skew from crawlers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelkin.functions.clock import MICROS_PER_MINUTE, epoch_micros
from reelkin.operators.baskets import STAGE_ROUTE


def sessionize_requests(
    searches: DataFrame, baskets: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Return one row per visit with request counts by type. A visit ends after more than ``gap_minutes`` of inactivity.

    A visit is ``completed`` if it has a search, then a staged basket, then a request for recommendations.
    """
    if gap_minutes < 1:
        raise ValueError("the pause must be at least one minute")
    requests = (
        searches.selectExpr(
            "visitor_id", "requested_at", "search_id AS id", "string(NULL) AS route"
        )
        .unionByName(
            baskets.selectExpr("visitor_id", "requested_at", "basket_id AS id", "route")
        )
        .where("visitor_id IS NOT NULL")
        .distinct()
    )
    slots = _summarize_time_slots(_assign_time_slots(requests, MICROS_PER_MINUTE))
    previous_end = "lag(ended_at) OVER (PARTITION BY visitor_id ORDER BY slot)"
    is_new_visit = (
        f"coalesce(started_at > {previous_end} + INTERVAL {gap_minutes} MINUTES, true)"
    )
    sessionized = slots.withColumn("opens", expr(is_new_visit)).selectExpr(
        "*", "count_if(opens) OVER (PARTITION BY visitor_id ORDER BY slot) AS visit"
    )
    # If the visit has a search in an earlier slot, every staged basket in this slot follows a search.
    has_prior_search = (
        "min(first_search) OVER (PARTITION BY visitor_id, visit) < started_at"
    )
    with_staged_at = sessionized.withColumn(
        "staged_at", expr(f"if({has_prior_search}, first_stage, stage_after_search)")
    )
    summary = with_staged_at.groupBy("visitor_id", "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            F.sum(column).alias(column)
            for column in ("n_searches", "n_staged", "n_generated")
        ),
        expr("coalesce(min(staged_at) <= max(last_generate), false) AS completed"),
    )
    return summary.drop("visit")


def _assign_time_slots(requests: DataFrame, slot_micros: int) -> DataFrame:
    with_micros = requests.withColumn("micros", epoch_micros("requested_at"))
    return with_micros.withColumn(
        "slot", expr(f"(micros - pmod(micros, {slot_micros})) DIV {slot_micros}")
    )


def _summarize_time_slots(requests: DataFrame) -> DataFrame:
    """Aggregate by visitor and slot. A slot is no longer than the inactivity gap, so it never spans two visits."""
    first_search = "min(if(route IS NULL, requested_at, NULL)) OVER (PARTITION BY visitor_id, slot)"
    agg_exprs = (
        "min(requested_at) AS started_at",
        "max(requested_at) AS ended_at",
        "count_if(route IS NULL) AS n_searches",
        "count_if(route = 'stage') AS n_staged",
        "count_if(route = 'generate') AS n_generated",
        "min(searched_at) AS first_search",
        "min(requested_at) FILTER (WHERE route = 'stage') AS first_stage",
        "min(requested_at) FILTER (WHERE route = 'stage' AND requested_at >= searched_at) AS stage_after_search",
        "max(requested_at) FILTER (WHERE route = 'generate') AS last_generate",
    )
    return (
        requests.withColumn("searched_at", expr(first_search))
        .groupBy("visitor_id", "slot")
        .agg(*map(expr, agg_exprs))
    )


def build_staging_events(
    searches: DataFrame, baskets: DataFrame, wait_minutes: int = 10
) -> DataFrame:
    """Union searches and staged baskets into one event table, in slots of ``wait_minutes``. Supports streaming.

    Each basket is replicated to the preceding slot, so all candidate matches for a search are in the search's slot.
    """
    slot_micros = wait_minutes * MICROS_PER_MINUTE
    search_events = _assign_time_slots(searches, slot_micros).selectExpr(
        "visitor_id", "slot", "micros", "search_id", "bigint(NULL) AS basket_id"
    )
    staged_baskets = _assign_time_slots(
        baskets.where(col("route") == STAGE_ROUTE).where("visitor_id IS NOT NULL"),
        slot_micros,
    )
    return search_events.unionByName(
        staged_baskets.selectExpr(
            "visitor_id",
            "stack(2, slot - 1, slot) AS slot",
            "micros",
            "bigint(NULL) AS search_id",
            "basket_id",
        )
    )


def find_next_staged_basket(events: DataFrame, wait_minutes: int = 10) -> DataFrame:
    """Match each search to the visitor's next staged basket within ``wait_minutes`` and add the delay, ``wait_micros``.

    Expects events from :func:`build_staging_events`. The as-of join uses a running minimum to avoid a cross product
    of a high-volume visitor's searches and baskets.
    """
    next_basket_expr = (
        "min(if(basket_id IS NULL, NULL, struct(micros, basket_id))) OVER "
        "(PARTITION BY visitor_id, slot, if(visitor_id IS NULL, search_id, 0) ORDER BY micros DESC)"
    )
    searches_with_next = (
        events.distinct()
        .withColumn("next", expr(next_basket_expr))
        .where("search_id IS NOT NULL")
    )
    within_tolerance = f"next.micros - micros <= {wait_minutes * MICROS_PER_MINUTE}"
    return searches_with_next.selectExpr(
        "search_id",
        "visitor_id",
        f"if({within_tolerance}, next.basket_id, NULL) AS basket_id",
        f"if({within_tolerance}, next.micros - micros, NULL) AS wait_micros",
    )
