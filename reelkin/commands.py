"""CLI wrappers for jobs that read input tables. Their arguments are limited to directory paths and plain values."""

import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelkin import plans
from reelkin.jobs import catalog, pair_store, refresh, scoring, serving
from reelkin.jobs.outcome import Outcome
from reelkin.jobs.rebuild import rebuild_recommender
from reelkin.operators.baskets import (
    get_seeded_baskets,
    get_skipped_baskets,
    get_staged_cards,
    validate_basket,
)
from reelkin.operators.pair_store import (
    TOP_PAIRS,
    filter_pairs_by_seeds,
    from_storage_schema,
    top_pairs_for_seeds,
)
from reelkin.operators.ranking import LIST_LENGTH, PAGE_SIZE
from reelkin.operators.recommend import recommend_for_basket
from reelkin.operators.relational import filter_in_list, sql_over_views
from reelkin.operators.search import search_catalog
from reelkin.operators.vocabulary import VOCABULARY_SIZE
from reelkin.sources.deliveries import read_listings
from reelkin.sources.files import write_csv, create_small_dataframe
from reelkin.sources.stored import StoredTable
from reelkin.sources.tables import read_table, read_tables, stream_table
from reelkin.streaming import feeds, requests

# Stream name -> (job, streaming input tables, static input tables).
STREAMS = {
    "pairs": (feeds.load_pairs, ["pair_lines"], []),
    "partners": (feeds.track_partners, ["pair_lines"], []),
    "listings": (feeds.track_listings, ["film_listings"], []),
    "tokens": (feeds.count_tokens, ["film_docs"], []),
    "answers": (
        requests.recommend_baskets,
        ["basket_requests"],
        ["stored_pairs", "films"],
    ),
    "statuses": (requests.count_statuses, ["basket_requests"], ["films"]),
    "trending": (requests.track_trending, ["basket_requests"], []),
    "conversions": (
        requests.track_conversions,
        ["search_requests", "basket_requests"],
        [],
    ),
}


class UsageError(ValueError):
    """Raised when a command receives an invalid argument."""


def start_table(
    spark: SparkSession, data_dir: str, name: str, table_dir: str
) -> Outcome:
    """Create or overwrite a stored table from an input table, such as films or stored_pairs."""
    return Outcome(
        StoredTable(spark, table_dir).replace(read_table(spark, data_dir, name))
    )


def ingest_documents(spark: SparkSession, data_dir: str, output_dir: str) -> Outcome:
    """Parse raw document lines, storing valid records and quarantining invalid ones."""
    return catalog.ingest_document_lines(
        read_table(spark, data_dir, "doc_lines"), output_dir
    )


def export_documents(
    spark: SparkSession, data_dir: str, output_dir: str, files: int | None = None
) -> Outcome:
    """Export documents as JSON array files, overwriting the output directory."""
    return catalog.export_documents(
        read_table(spark, data_dir, "film_docs"), output_dir, files
    )


def export_listings(spark: SparkSession, data_dir: str, output_dir: str) -> Outcome:
    """Export listings as CSV, overwriting the output directory."""
    write_csv(read_table(spark, data_dir, "film_listings"), output_dir)
    return Outcome(read_listings(spark, output_dir))


def upsert_catalog(
    spark: SparkSession, data_dir: str, table_dir: str, rejects_dir: str
) -> Outcome:
    """Upsert listings into a stored catalog."""
    return catalog.upsert_catalog(
        read_table(spark, data_dir, "film_listings"), table_dir, rejects_dir
    )


def load_pair_files(spark: SparkSession, data_dir: str, table_dir: str) -> Outcome:
    """Append pending score files to a stored pair table, loading each file atomically."""
    return pair_store.load_pair_files(
        read_table(spark, data_dir, "pair_lines"), table_dir
    )


def upsert_pairs(
    spark: SparkSession, data_dir: str, table_dir: str, rejects_dir: str
) -> Outcome:
    """Upsert pending score lines into a stored pair table."""
    return pair_store.upsert_pair_lines(
        read_table(spark, data_dir, "pair_lines"), table_dir, rejects_dir
    )


def retitle_pairs(
    spark: SparkSession, data_dir: str, table_dir: str, rejects_dir: str
) -> Outcome:
    """Propagate title changes from the listings to a stored pair table."""
    films, listings = read_tables(spark, data_dir, "films", "film_listings")
    return pair_store.retitle_pair_table(films, listings, table_dir, rejects_dir)


def load_serving(spark: SparkSession, data_dir: str, serving_dir: str) -> Outcome:
    """Load the catalog and pending score files into a directory that the serving commands can read."""
    films, pairs, lines = read_tables(
        spark, data_dir, "films", "stored_pairs", "pair_lines"
    )
    return serving.load_serving_tables(films, pairs, lines, serving_dir)


def compact_pairs(spark: SparkSession, data_dir: str, table_dir: str) -> Outcome:
    """Compact a stored pair table to one current row per pair of catalog titles."""
    return pair_store.compact_pair_table(
        read_table(spark, data_dir, "films"), table_dir
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, table_dir: str, size: int = VOCABULARY_SIZE
) -> Outcome:
    """Fit and store the film token vocabulary."""
    return scoring.store_vocabulary(
        *read_tables(spark, data_dir, "films", "film_credits"), table_dir, size
    )


def build_neighbors(
    spark: SparkSession, data_dir: str, store_dir: str, k: int = LIST_LENGTH
) -> Outcome:
    """Store each film's tokens and top-k neighbors, based on the listings received so far."""
    return refresh.build_neighbor_store(
        *read_tables(spark, data_dir, "films", "film_credits", "film_listings"),
        store_dir,
        k,
    )


def refresh_neighbors(
    spark: SparkSession, data_dir: str, store_dir: str, k: int = LIST_LENGTH
) -> Outcome:
    """Incrementally refresh stored neighbors from unprocessed listings."""
    return refresh.refresh_neighbor_store(
        *read_tables(spark, data_dir, "film_credits", "film_listings"), store_dir, k
    )


def rebuild(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = PAGE_SIZE
) -> Outcome:
    """Run the pipeline from raw catalogs to recommendation cards, skipping completed stages."""
    return rebuild_recommender(
        *read_tables(spark, data_dir, "film_listings", "film_docs", "film_credits"),
        output_dir,
        k,
    )


def answer_baskets(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = PAGE_SIZE
) -> Outcome:
    """Store recommendation cards for every logged basket."""
    return serving.answer_baskets(
        *read_tables(spark, data_dir, "basket_requests", "stored_pairs", "films"),
        output_dir,
        k,
    )


def answer_searches(
    spark: SparkSession, data_dir: str, output_dir: str, page_size: int = PAGE_SIZE
) -> Outcome:
    """Store the page of result cards for every logged search."""
    return serving.answer_searches(
        *read_tables(spark, data_dir, "search_requests", "films"), output_dir, page_size
    )


def recommend(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str],
    k: int = PAGE_SIZE,
    combine: str = "last_seen",
) -> Outcome:
    """Show recommendation cards for one to three titles, using the stored scores."""
    basket = _create_basket_df(spark, titles)
    if skipped_basket := get_skipped_baskets(basket).first():
        raise UsageError(f"A basket needs one to three titles: {skipped_basket.reason}")
    pairs, films = read_tables(spark, data_dir, "stored_pairs", "films")
    cards = recommend_for_basket(
        filter_pairs_by_seeds(from_storage_schema(pairs), titles),
        films,
        get_seeded_baskets(basket),
        k,
        combine,
    )
    return Outcome(cards.drop("basket_id").orderBy("rank"))


def stage(spark: SparkSession, data_dir: str, titles: Sequence[str]) -> Outcome:
    """Validate a list of titles and show their cards, or report that it is too long, empty or has unknown titles."""
    basket = _create_basket_df(spark, titles)
    films = filter_in_list(read_table(spark, data_dir, "films"), "title", titles)
    validation = validate_basket(basket, films).first()
    cards = get_staged_cards(basket, films).drop("basket_id").orderBy("title", "id")
    return Outcome(cards, {"status": validation.status, "missing": validation.missing})


def top_pairs(
    spark: SparkSession, data_dir: str, titles: Sequence[str], k: int = TOP_PAIRS
) -> Outcome:
    """Show the top-scoring stored pairs that include either of the first two titles."""
    pairs = from_storage_schema(read_table(spark, data_dir, "stored_pairs"))
    return Outcome(top_pairs_for_seeds(pairs, titles, k=k).orderBy("rank"))


def search(
    spark: SparkSession,
    data_dir: str,
    pattern: str,
    page: int = 0,
    page_size: int = PAGE_SIZE,
) -> Outcome:
    """Show one page of films whose title matches a regular expression."""
    return Outcome(
        search_catalog(read_table(spark, data_dir, "films"), pattern, page, page_size)
    )


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    tables: Sequence[str],
    bind: Sequence[str] = (),
) -> Outcome:
    """Run a SQL query over the named input tables. Each NAME=VALUE after --bind sets the named parameter :NAME."""
    views = {name: read_table(spark, data_dir, name) for name in tables}
    return Outcome(
        sql_over_views(
            spark, statement, views, dict(binding.split("=", 1) for binding in bind)
        )
    )


def query(
    spark: SparkSession, name: str, data_dir: str, bind: Sequence[str] = ()
) -> Outcome:
    """Run a named query from reelkin.plans. Each NAME=VALUE after --bind sets a parameter; pass lists as JSON."""
    query_fn = _get_option(get_named_queries(), name)
    parameters = dict(list(inspect.signature(query_fn).parameters.items())[2:])
    kwargs = {
        key: _parse_argument(text, _get_option(parameters, key))
        for key, _, text in (binding.partition("=") for binding in bind)
    }
    return Outcome(query_fn(spark, data_dir, **kwargs))


def stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> Outcome:
    """Run a streaming job on the available files, or until stopped if given a trigger interval such as '1 minute'."""
    job, streaming_tables, static_tables = _get_option(STREAMS, name)
    streams = [
        stream_table(spark, data_dir, table, files_per_batch)
        for table in streaming_tables
    ]
    return Outcome(
        job(
            *streams,
            *read_tables(spark, data_dir, *static_tables),
            output_dir,
            interval=interval,
        )
    )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in :mod:`reelkin.plans` that require only ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            if [p.name for p in parameters if p.default is p.empty] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def _create_basket_df(spark: SparkSession, titles: Sequence[str]) -> DataFrame:
    return create_small_dataframe(
        spark, [(0, list(titles))], "basket_id bigint, titles array<string>"
    )


def _parse_argument(text: str, parameter: inspect.Parameter) -> object:
    if parameter.annotation in (str, str | None):
        return text
    return (
        datetime.fromisoformat(text)
        if parameter.annotation is datetime
        else json.loads(text)
    )


def _get_option[T](options: dict[str, T], name: str) -> T:
    if name not in options:
        raise UsageError(
            f"Unknown name {name!r}; choose from {', '.join(sorted(options))}"
        )
    return options[name]
