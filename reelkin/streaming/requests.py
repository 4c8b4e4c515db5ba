"""Streaming jobs for visitor search and basket requests. Each job returns its output table's rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from reelkin.operators.baskets import add_request_status, get_requested_seeds
from reelkin.operators.pair_store import from_storage_schema
from reelkin.operators.ranking import PAGE_SIZE
from reelkin.operators.recommend import recommend_from_shortlists, build_seed_shortlists
from reelkin.operators.visits import find_next_staged_basket, build_staging_events
from reelkin.sources.scratch import materialize, scratch_scope
from reelkin.sources.stored import StoredTable
from reelkin.streaming.leaderboard import Leaderboard
from reelkin.streaming.runner import run_stream

_RECOMMENDATION_SCHEMA = "basket_id bigint, rank int, id bigint, title string, poster string, tagline string, score double"
_STATUS_COUNT_SCHEMA = (
    "hour_start timestamp_ntz, route string, status string, n_baskets bigint"
)
_CONVERSION_SCHEMA = (
    "search_id bigint, visitor_id bigint, basket_id bigint, wait_micros bigint"
)


def recommend_baskets(
    requests: DataFrame,
    pairs: DataFrame,
    films: DataFrame,
    output_dir: str,
    k: int = PAGE_SIZE,
    interval: str | None = None,
) -> DataFrame:
    """Append recommendations for each new basket to ``answers``. Shortlists are built from ``pairs`` at startup."""
    recommendations = StoredTable(
        requests.sparkSession, f"{output_dir}/answers", _RECOMMENDATION_SCHEMA
    )
    with scratch_scope(requests.sparkSession):
        shortlists = materialize(build_seed_shortlists(from_storage_schema(pairs), k))

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            recommendations.add(
                recommend_from_shortlists(shortlists, films, batch, k), batch_id
            )

        run_stream(
            get_requested_seeds(requests).select("basket_id", "seeds"),
            write_batch,
            output_dir,
            interval,
        )
    return recommendations.read()


def count_statuses(
    requests: DataFrame, films: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain basket counts per hour, route and status in ``status_counts``."""
    key = ("hour_start", "route", "status")
    day_expr = "unix_date(date(hour_start))"
    table = StoredTable(
        requests.sparkSession,
        f"{output_dir}/status_counts",
        _STATUS_COUNT_SCHEMA,
        key,
        day_expr,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = add_request_status(batch, films).groupBy(*key).count()
        joined = batch_counts.join(
            table.lookup(batch.select("hour_start")), list(key), "left"
        )
        table.add(
            joined.selectExpr(*key, "count + coalesce(n_baskets, 0) AS n_baskets"),
            batch_id,
        )

    hour = window("requested_at", "1 hour")["start"].alias("hour_start")
    run_stream(
        requests.select("basket_id", hour, "route", "titles").dropDuplicates(
            ["basket_id"]
        ),
        write_batch,
        output_dir,
        interval,
    )
    return table.read()


def track_trending(
    requests: DataFrame, output_dir: str, k: int = 10, interval: str | None = None
) -> DataFrame:
    """Maintain the top ``k`` seeds by basket count in ``trending``, over 24-hour windows sliding every six hours."""
    leaderboard = Leaderboard(
        requests.sparkSession, f"{output_dir}/trending", "timestamp_ntz", "bigint", k
    )
    seed_titles = get_requested_seeds(requests).selectExpr(
        "requested_at", "explode(seeds) AS title"
    )
    counts = seed_titles.groupBy(
        window("requested_at", "24 hours", "6 hours"), "title"
    ).count()
    run_stream(
        counts.selectExpr("window.start AS board", "title", "count AS value"),
        leaderboard.update,
        output_dir,
        interval,
        "update",
    )
    return leaderboard.read().toDF("window_start", "rank", "title", "n_baskets")


def track_conversions(
    searches: DataFrame,
    baskets: DataFrame,
    output_dir: str,
    wait_minutes: int = 10,
    interval: str | None = None,
) -> DataFrame:
    """Match each search to its visitor's first basket staged within ``wait_minutes``, and upsert into ``conversions``.

    A late-arriving basket can change an earlier result, which a stream-stream join cannot retract. Events are
    therefore stored partitioned by day, and each batch reads only the affected days to recompute its visitors' time
    slots.
    """
    spark = searches.sparkSession
    stream = build_staging_events(searches, baskets, wait_minutes)
    events = StoredTable(
        spark,
        f"{output_dir}/events",
        stream.schema,
        part=f"slot * {wait_minutes:d} DIV (24 * 60)",
    )
    conversions = StoredTable(
        spark, f"{output_dir}/conversions", _CONVERSION_SCHEMA, ("search_id",)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        existing_events = events.lookup(batch.select("visitor_id", "slot"))
        conversions.add(
            find_next_staged_basket(batch.unionByName(existing_events), wait_minutes),
            batch_id,
        )
        events.add(
            batch.where("visitor_id IS NOT NULL")
            .distinct()
            .sortWithinPartitions("slot"),
            batch_id,
        )

    run_stream(stream, write_batch, output_dir, interval)
    return conversions.read()
