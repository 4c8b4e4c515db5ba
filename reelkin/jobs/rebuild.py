"""End-to-end pipeline from raw catalogs to recommendation cards."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelkin.jobs.outcome import Outcome
from reelkin.operators.bags import tokens_from_json_columns
from reelkin.operators.catalog import merge_catalogs
from reelkin.operators.content import build_serving_pairs
from reelkin.operators.pair_store import (
    from_storage_schema,
    top_pairs_per_title,
    to_storage_schema,
)
from reelkin.operators.ranking import PAGE_SIZE
from reelkin.operators.skew import join_spread, materialize_if_large
from reelkin.schemas import CARD_COLUMNS
from reelkin.sources.stored import StoredTable


def rebuild_recommender(
    listings: DataFrame,
    docs: DataFrame,
    credits: DataFrame,
    output_dir: str,
    k: int = PAGE_SIZE,
) -> Outcome:
    """Build and store the merged ``catalog``, the serving ``pairs`` and per-title ``recommendations``.

    Each stage reads only stored tables and is skipped if its output table exists, so rerunning with the same
    directory resumes an interrupted run. Use a new directory for new inputs.
    """
    stages_run: list[str] = []

    def run_stage(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(listings.sparkSession, f"{output_dir}/{name}")
        if table.exists():
            return table.read()
        stages_run.append(name)
        return table.replace(build_fn())

    catalog = run_stage("catalog", lambda: merge_catalogs(listings, docs))
    pairs = run_stage(
        "pairs",
        lambda: to_storage_schema(
            build_serving_pairs(
                tokens_from_json_columns(catalog, credits, key="title"), k
            )
        ),
    )
    cards = run_stage(
        "recommendations",
        lambda: _build_cards_per_title(from_storage_schema(pairs), catalog, k),
    )
    return Outcome(cards, {"stages_run": stages_run})


def _build_cards_per_title(pairs: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    cards = join_spread(
        materialize_if_large(top_pairs_per_title(pairs, k)),
        catalog.select(*CARD_COLUMNS),
        ["title"],
    )
    return cards.selectExpr("seed AS seed_title", "rank", *CARD_COLUMNS, "score")
