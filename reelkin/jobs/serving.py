"""Batch jobs that answer logged requests."""

from pyspark.sql import DataFrame

from reelkin.jobs.outcome import Outcome
from reelkin.jobs.pair_store import load_pair_files
from reelkin.operators.baskets import (
    GENERATE_ROUTE,
    get_baskets_for_route,
    get_seeded_baskets,
    get_skipped_baskets,
)
from reelkin.operators.pair_store import from_storage_schema
from reelkin.operators.ranking import PAGE_SIZE
from reelkin.operators.recommend import recommend_for_basket
from reelkin.operators.search import (
    dedup_and_validate_searches,
    search_documents,
    search_pages,
)
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize
from reelkin.sources.stored import StoredTable

_TOO_DEEP_REASON_EXPR = "'pattern_too_deep' AS reason"


def answer_baskets(
    requests: DataFrame,
    pairs: DataFrame,
    films: DataFrame,
    output_dir: str,
    k: int = PAGE_SIZE,
) -> Outcome:
    """Write each basket's recommended cards to ``answers``, and baskets with an invalid size to ``skipped``."""
    spark = requests.sparkSession
    baskets = get_baskets_for_route(requests, GENERATE_ROUTE)
    StoredTable(spark, f"{output_dir}/skipped").replace(get_skipped_baskets(baskets))
    cards = recommend_for_basket(
        from_storage_schema(pairs), films, get_seeded_baskets(baskets), k
    )
    return Outcome(StoredTable(spark, f"{output_dir}/answers").replace(cards))


def answer_searches(
    requests: DataFrame, films: DataFrame, output_dir: str, page_size: int = PAGE_SIZE
) -> Outcome:
    """Write each title search's result page to ``answers``, and searches that cannot be evaluated to ``skipped``."""
    spark = requests.sparkSession
    searches = materialize(dedup_and_validate_searches(requests))
    valid_searches = searches.where("reason IS NULL").drop("reason")
    pages, too_deep_patterns = search_pages(valid_searches, films, page_size)
    too_deep_searches = join_spread(
        valid_searches, too_deep_patterns, ["query_text"], "left_semi"
    ).selectExpr("*", _TOO_DEEP_REASON_EXPR)
    StoredTable(spark, f"{output_dir}/skipped").replace(
        searches.where("reason IS NOT NULL").unionByName(too_deep_searches)
    )
    return Outcome(StoredTable(spark, f"{output_dir}/answers").replace(pages))


def run_document_searches(
    requests: DataFrame, docs: DataFrame, output_dir: str, k: int = 10
) -> Outcome:
    """Write each pattern's first ``k`` matches to ``answers``, and patterns that recurse too deeply to ``skipped``."""
    spark = requests.sparkSession
    matched_docs, too_deep_patterns = search_documents(requests, docs, k=k)
    StoredTable(spark, f"{output_dir}/skipped").replace(
        too_deep_patterns.selectExpr("query_text", _TOO_DEEP_REASON_EXPR)
    )
    return Outcome(StoredTable(spark, f"{output_dir}/answers").replace(matched_docs))


def load_serving_tables(
    films: DataFrame, pairs: DataFrame, lines: DataFrame, serving_dir: str
) -> Outcome:
    """Load the film and pair serving tables, and return one row of load statistics per score file.

    ``films`` overwrites the stored catalog. ``pairs`` initializes the pair table if it does not exist, and each valid
    score file in ``lines`` is appended exactly once. ``serving_dir`` can then be read like any data directory.
    """
    spark = films.sparkSession
    StoredTable(spark, f"{serving_dir}/films").replace(films)
    pairs_table = StoredTable(spark, f"{serving_dir}/stored_pairs")
    if not pairs_table.exists():
        pairs_table.replace(pairs)
    load_result = load_pair_files(lines, pairs_table.path)
    rejected_files = StoredTable(spark, f"{serving_dir}/rejected_files").replace(
        load_result.rows.where("status = 'rejected'")
    )
    return Outcome(
        load_result.rows,
        {"pairs": load_result.report["rows"], "rejected_files": rejected_files.count()},
    )
