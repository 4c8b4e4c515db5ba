"""Regular-expression search for a single pattern or an entire search log."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType

from reelkin.functions.patterns import is_valid_pattern, to_stack_safe_regex, try_match
from reelkin.operators.pattern_join import match_patterns
from reelkin.operators.ranking import PAGE_SIZE, add_row_numbers, paginate, top_k
from reelkin.operators.skew import join_spread, materialize_if_large
from reelkin.schemas import CARD_COLUMNS
from reelkin.sources.files import create_small_dataframe
from reelkin.sources.scratch import materialize

DOCUMENT_SEARCH_FIELDS = ("title", "cast_names", "genres", "plot", "directors")

# The largest top-k limit that Spark applies before a shuffle with its default settings.
_SHALLOW_DEPTH = 999

# Approximate size of the first batch in a document search, and the growth factor for each later batch.
FIRST_WAVE = 8192
BATCH_GROWTH_FACTOR = 32


class SearchResults(NamedTuple):
    """The result ``rows`` of a bulk search, and the ``undecided`` patterns (``query_text``) excluded from them.

    A pattern is undecided if matching it against some text overflows the stack.
    """

    rows: DataFrame
    undecided: DataFrame


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose ``column`` contains a case-insensitive match for the pattern. Nulls never match."""
    return filter_regex_any_field(df, [column], pattern)


def filter_regex_any_field(
    df: DataFrame, columns: Sequence[str], pattern: str
) -> DataFrame:
    """Keep rows where any of ``columns`` matches the pattern. An array matches if any element does.

    An invalid pattern raises ``ValueError``. A stack overflow in the matcher fails the query but not the executor.
    """
    pattern_df = create_small_dataframe(df.sparkSession, [(pattern,)], "pattern string")
    is_valid, regex = pattern_df.select(
        is_valid_pattern("pattern"), to_stack_safe_regex("pattern")
    ).first()
    if not is_valid:
        raise ValueError(f"{pattern!r} is no valid pattern")
    overflow_error = raise_error(lit(f"The pattern {pattern!r} recurses too deeply"))

    def matches(text: Column) -> Column:
        return when(
            text.isNotNull(), coalesce(try_match(text, lit(regex)), overflow_error)
        )

    return df.where(
        reduce(
            or_,
            (
                exists(c, matches) if _is_array_column(df, c) else matches(col(c))
                for c in columns
            ),
        )
    )


def search_catalog(
    catalog: DataFrame, pattern: str, page: int = 0, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of cards whose title matches the pattern, ordered by id."""
    return paginate(
        filter_regex(catalog.select(*CARD_COLUMNS), "title", pattern), "id", page, size
    )


def dedup_and_validate_searches(requests: DataFrame) -> DataFrame:
    """Deduplicate logged searches by ``search_id``, adding ``page`` and, for invalid ones, a rejection ``reason``."""
    page = coalesce("page_no", lit(0))
    reason = (
        when(col("query_text").isNull(), "null_pattern")
        .when(~is_valid_pattern("query_text"), "invalid_pattern")
        .when(page < 0, "negative_page")
    )
    searches = requests.select("search_id", "query_text", "page_no").dropDuplicates(
        ["search_id"]
    )
    return searches.select(
        "search_id", "query_text", page.alias("page"), reason.alias("reason")
    )


def search_pages(
    searches: DataFrame, catalog: DataFrame, size: int = PAGE_SIZE
) -> SearchResults:
    """Return, per ``search_id``, the requested ``page`` of cards whose title matches ``query_text``, ordered by id.

    Each distinct pattern is matched once and each distinct page is built once, however often they are requested. A
    pattern's matches are ranked only through its last requested page, plus one lookahead row.
    """
    if size < 1:
        raise ValueError("the page size must be at least 1")
    in_range_searches = searches.where(f"bigint(page) * {size} < {catalog.count()}")
    depths = materialize(
        in_range_searches.groupBy("query_text").agg(
            expr(f"(max(page) + 1L) * {size} + 1 AS depth")
        )
    )

    def limit_matches(matches: DataFrame) -> DataFrame:
        # If the depth exceeds the pre-shuffle limit, give each match its own window partition so none is dropped.
        keyed_matches = join_spread(matches, depths, ["query_text"])
        keyed_matches = keyed_matches.withColumn(
            "lane", expr(f"if(depth > {_SHALLOW_DEPTH}, id, NULL)")
        )
        top_matches = top_k(
            keyed_matches, ["query_text", "lane"], "undecided DESC, id", _SHALLOW_DEPTH
        )
        return top_matches.where("rank <= depth").select(
            "query_text", "id", "undecided"
        )

    matches = _split_undecided(
        match_patterns(depths, catalog.selectExpr("id", "title AS text"), limit_matches)
    )
    numbered = add_row_numbers(matches.rows, ["query_text"], "id", "n")
    paginated = numbered.selectExpr(
        "query_text",
        "id",
        f"(n - 1) DIV {size} AS page",
        f"int((n - 1) % {size}) + 1 AS slot",
    )
    # Append each page's first match to the previous page as a lookahead row, to signal that a next page exists.
    lookahead_expr = f"stack(2, page, slot, page - 1, slot + {size}) AS (page, slot)"
    slots = paginated.selectExpr("query_text", "id", lookahead_expr).where(
        f"slot <= {size + 1}"
    )
    page_keys = ["query_text", "page"]
    pages = (
        slots.join(searches.select(*page_keys).distinct(), page_keys, "left_semi")
        .selectExpr(
            "*",
            f"int(if(max(slot) OVER (PARTITION BY query_text, page) > {size}, page + 1, -1)) AS next_page",
        )
        .where(f"slot <= {size}")
    )
    cards = join_spread(
        materialize_if_large(pages), catalog.select(*CARD_COLUMNS), ["id"]
    )
    results = join_spread(searches.select("search_id", *page_keys), cards, page_keys)
    page_links = "int(page - 1) AS prev_page", "next_page"
    return SearchResults(
        results.selectExpr("search_id", "slot", *CARD_COLUMNS, *page_links),
        matches.undecided,
    )


def count_search_hits(
    requests: DataFrame, catalog: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``n_searches``, ``n_hits``, ``n_pages`` and a ``status`` (invalid, no_hits or ok) per logged pattern.

    A pattern that overflows the matcher's stack on any title has status ``undecided`` and null hit and page counts.
    """

    def aggregate_hits(matches: DataFrame) -> DataFrame:
        return matches.groupBy("query_text").agg(
            F.sum("count").alias("hits"), F.max("undecided").alias("undecided")
        )

    searches = (
        requests.where("query_text IS NOT NULL")
        .select("search_id", "query_text")
        .distinct()
    )
    search_counts = searches.groupBy("query_text").agg(count("*").alias("n_searches"))
    title_counts = catalog.groupBy(col("title").alias("text")).count()
    hits = match_patterns(requests, title_counts, aggregate_hits)
    is_countable = is_valid_pattern("query_text") & expr("undecided IS NOT true")
    return (
        search_counts.join(hits, "query_text", "left")
        .withColumn("n_hits", when(is_countable, coalesce("hits", lit(0))))
        .selectExpr(
            "query_text",
            "n_searches",
            "CASE WHEN n_hits > 0 THEN 'ok' WHEN n_hits = 0 THEN 'no_hits' WHEN undecided THEN 'undecided' "
            "ELSE 'invalid' END AS status",
            "n_hits",
            f"(n_hits + {size - 1}) DIV {size} AS n_pages",
        )
    )


def search_documents(
    patterns: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_SEARCH_FIELDS,
    k: int = 10,
) -> SearchResults:
    """Return each pattern's first ``k`` documents by ``doc_oid`` that match in any field, with the matching fields.

    Documents are scanned in batches of increasing size, in ``doc_oid`` order. Patterns that already have ``k`` matches
    are skipped in later batches, which avoids computing matches for common words that could never be returned.
    """

    def aggregate_doc_matches(matches: DataFrame) -> DataFrame:
        aggregates = expr("sort_array(collect_set(field)) AS matched_in"), F.max(
            "undecided"
        ).alias("undecided")
        return get_first_docs(
            matches.groupBy("query_text", "doc_oid").agg(*aggregates)
        ).drop("rank")

    def get_first_docs(matches: DataFrame) -> DataFrame:
        return top_k(matches, ["query_text"], "doc_oid", k)

    pending = patterns.select("query_text").distinct()
    first_docs = None
    for batch in _iter_doc_batches(docs):
        if first_docs is not None:
            pending = pending.join(
                first_docs.where(f"rank = {k}"), "query_text", "left_anti"
            )
        hits = match_patterns(
            pending, _explode_field_texts(batch, fields), aggregate_doc_matches
        )
        first_docs = materialize(
            get_first_docs(
                hits if first_docs is None else hits.union(first_docs.drop("rank"))
            )
        )
    results = _split_undecided(first_docs)
    with_titles = join_spread(
        results.rows, docs.select("doc_oid", "title"), ["doc_oid"]
    )
    return SearchResults(
        with_titles.select("query_text", "rank", "doc_oid", "title", "matched_in"),
        results.undecided,
    )


def _split_undecided(matches: DataFrame) -> SearchResults:
    undecided = materialize(matches.where("undecided").select("query_text").distinct())
    return SearchResults(
        join_spread(matches.drop("undecided"), undecided, ["query_text"], "left_anti"),
        undecided,
    )


def _iter_doc_batches(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield all documents in consecutive ``doc_oid`` ranges. Boundaries need not be exact, so they are sampled."""
    n_docs = docs.count()
    batch_size = FIRST_WAVE
    sample_size = 64
    while 4 * batch_size < n_docs:
        sampled_rows = (
            docs.select("doc_oid")
            .sample(min(1.0, sample_size / batch_size), seed=0)
            .orderBy("doc_oid")
            .take(sample_size)
        )
        if sampled_rows:
            in_batch = col("doc_oid") <= sampled_rows[-1].doc_oid
            yield docs.where(in_batch)
            docs = docs.where(~in_batch)
        batch_size *= BATCH_GROWTH_FACTOR
    yield docs


def _explode_field_texts(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    map_entries = ", ".join(
        f"'{field}', {field if _is_array_column(docs, field) else f'array({field})'}"
        for field in fields
    )
    texts = docs.selectExpr(
        "doc_oid", f"explode(map({map_entries})) AS (field, entries)"
    )
    return texts.selectExpr("doc_oid", "field", "explode(entries) AS text")


def _is_array_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)
