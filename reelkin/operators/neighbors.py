"""Exact top-k neighbor search, with a per-item cost bounded by the item's token count rather than the catalog size.

Neighbors that share a rare token are found in that token's block. For all other items the score depends only on the
signature, so only the first few items by title of each signature can reach the top k. A small set of these
*representatives* is compared with every query as one extra block; a large set is searched through
:mod:`reelkin.operators.buckets`.

Neighbor lists have the columns ``key``, ``rank``, ``neighbor_key``, ``neighbor_title`` and ``score``, and are ordered
by score descending, then title, then key. Items with a null title are excluded.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, xxhash64

from reelkin.functions.tokens import token_score
from reelkin.operators.bags import postings
from reelkin.operators.blocks import (
    ENTRY_BYTES,
    SEAT_BYTES,
    TERM_BYTES,
    top_k_in_blocks,
    merge_top_k_entries,
    assign_blocks,
)
from reelkin.operators.buckets import SearchConfig, limit_group_members, search_buckets
from reelkin.operators.ranking import LIST_LENGTH, top_k
from reelkin.operators.signatures import (
    SIGNATURE_EXPR,
    CommonTokens,
    build_count_vectors,
    collect_vectors,
    build_rare_token_blocks,
)
from reelkin.operators.skew import (
    Salting,
    estimate_output_bytes,
    fan_out,
    has_hot_key,
    join_spread,
    join_tiled,
    estimate_task_count,
)
from reelkin.operators.vocabulary import with_rarity
from reelkin.settings import BLOCK_SIZE, RARE_TOKEN_THRESHOLD
from reelkin.sources.scratch import materialize, get_in_memory_bytes

# A query vector is replicated to the block of each of its tokens. Queries with more tokens use a corpus scan instead.
MAX_QUERY_TOKENS = 256

# Representatives are compared with every query as long as they fit in this many blocks.
_REPRESENTATIVE_BLOCKS = 8


def find_all_neighbors(bags: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's top ``k`` neighbors with a different title by token-count dot product, including zeros."""
    return _find_corpus_neighbors(build_count_vectors(bags), SearchConfig(k))


def find_nearest_titles(bags: DataFrame, k: int) -> DataFrame:
    """Like :func:`find_all_neighbors`, but return ``k`` distinct titles per item, using each title's best item."""
    return _find_corpus_neighbors(
        build_count_vectors(bags), SearchConfig(k, distinct_titles=True)
    )


def find_cosine_neighbors(bags: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's top ``k`` neighbors with a different title and a positive cosine, compared to 9 decimals."""
    norm_expr = "sqrt(aggregate(terms, 0D, (total, t) -> total + t.weight * t.weight)) AS length"
    unit_terms_expr = (
        "transform(terms, t -> struct(t.token, t.weight / length AS weight)) AS terms"
    )
    vectors = (
        build_count_vectors(bags)
        .selectExpr("*", norm_expr)
        .selectExpr("key", "title", unit_terms_expr)
    )
    neighbors = _find_corpus_neighbors(vectors, SearchConfig(k, decimals=9))
    return neighbors.where("score > 0").withColumn("score", expr("least(score, 1D)"))


def find_tfidf_neighbors(bags: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's top ``k`` neighbors with a different title by TF-IDF dot product.

    The IDF is ln(item count / document frequency). Only positive scores are kept, compared to 6 decimals.
    """
    bags = materialize(bags)
    weighted = with_rarity(postings(bags), bags.count()).selectExpr(
        "key", "title", "token", "tf * idf AS weight"
    )
    return _find_corpus_neighbors(
        collect_vectors(weighted), SearchConfig(k, decimals=6)
    ).where("score > 0")


def find_query_neighbors(
    query_bags: DataFrame, bags: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` items of ``bags`` with a different title for each query bag, including zero scores."""
    queries = query_bags.where("title IS NOT NULL").selectExpr(
        "key", "array(title) AS excluded", "tokens"
    )
    return _search_top_k(
        _materialize_corpus(build_count_vectors(bags)),
        build_count_vectors(queries),
        SearchConfig(k),
    )


def search_neighbors(
    queries: DataFrame, bags: DataFrame, k: int, n_excluded: int
) -> DataFrame:
    """Return the top ``k`` items of ``bags`` for query vectors of any length, including zero scores.

    ``queries`` has one row per ``key`` and ``token``, with its ``weight`` and the query's ``excluded`` list of up to
    ``n_excluded`` titles. A query without tokens has one row with a null token.
    """
    queries = materialize(queries)
    corpus = _materialize_corpus(build_count_vectors(bags))
    search = SearchConfig(k, n_excluded)
    wide_keys = (
        queries.groupBy("key")
        .count()
        .where(f"count > {MAX_QUERY_TOKENS}")
        .selectExpr("key", "true AS wide")
    )
    if wide_keys.isEmpty():
        return _search_top_k(corpus, collect_vectors(queries), search)
    flagged = join_spread(queries, materialize(wide_keys), ["key"], "left")
    # Wide queries also go through the regular search as empty vectors, which supplies their zero-score neighbors.
    empty_queries = flagged.where("wide").select("key", "excluded").distinct()
    narrow_queries = (
        flagged.where("wide IS NULL")
        .drop("wide")
        .unionByName(empty_queries, allowMissingColumns=True)
    )
    scan_entries = _scan(
        flagged.where("wide AND token IS NOT NULL").drop("wide"), corpus, search
    )
    return _search_top_k(corpus, collect_vectors(narrow_queries), search, scan_entries)


def recommend_for_item(bags: DataFrame, title: str, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` matches between seed items with exactly this title and items with a different title.

    The output columns are ``rank``, ``key``, ``title`` and ``score``. An item can appear once per seed item, and an
    unknown title returns no rows. With few seed items, their tokens are inlined as literals in a single scan;
    otherwise the neighbor search is used.
    """
    bags = materialize(bags)
    seeds = bags.where(col("title") == title)
    candidates = bags.where(col("title") != title)
    max_inline_seeds = RARE_TOKEN_THRESHOLD.get(bags.sparkSession)
    seed_rows = seeds.select("tokens").take(max_inline_seeds + 1)
    if len(seed_rows) <= max_inline_seeds:
        seed_tokens = lit([row.tokens for row in seed_rows]).cast(
            "array<array<string>>"
        )
        paired = candidates.withColumn("seed_tokens", explode(seed_tokens))
        scored = paired.select(
            "key", "title", token_score("seed_tokens", "tokens").alias("score")
        )
    else:
        scored = find_query_neighbors(seeds, candidates, k).selectExpr(
            "neighbor_key AS key", "neighbor_title AS title", "score"
        )
    return top_k(scored, [], "score DESC, title, key", k).select(
        "rank", "key", "title", "score"
    )


def rename_film_keys(neighbors: DataFrame) -> DataFrame:
    """Rename the key columns of film neighbor lists to ``id`` and ``neighbor_id``."""
    return neighbors.withColumnsRenamed({"key": "id", "neighbor_key": "neighbor_id"})


def _find_corpus_neighbors(vectors: DataFrame, search: SearchConfig) -> DataFrame:
    return _search_top_k(_materialize_corpus(vectors), None, search)


def _materialize_corpus(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.where("title IS NOT NULL").select("key", "title", "terms")
    )


def _search_top_k(
    corpus: DataFrame,
    queries: DataFrame | None,
    search: SearchConfig,
    extra_entries: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top k by merging a few partial ``entries`` lists with any precomputed ``extra_entries``.

    If ``queries`` is None, the corpus is searched against itself. Block rows and partial lists are many times larger
    than the vectors, so their sizes determine the task count.
    """
    common_tokens = CommonTokens.of(corpus)
    has_hot_title = has_hot_key(corpus, ["title"])
    items = common_tokens.split(corpus)
    if queries is None:
        query_vectors, block_rows = items.withColumn(
            "excluded", array("title")
        ), build_rare_token_blocks(items)
        block_bytes = _estimate_block_bytes(items)
    else:
        queries = materialize(queries)
        query_vectors = common_tokens.split(queries)
        block_rows, block_bytes = _build_salted_token_blocks(
            query_vectors, items, search
        ), _estimate_block_bytes(items) + _estimate_block_bytes(query_vectors)
    signatures = items.selectExpr("key", "title", "common", SIGNATURE_EXPR)
    representatives = limit_group_members(
        signatures, ["signature"], search, has_hot_title
    ).select("key", "title", "common")

    def search_and_merge(
        block_rows: DataFrame, *other_entries: DataFrame | None
    ) -> DataFrame:
        block_entries = top_k_in_blocks(
            block_rows, search.k, search.decimals, search.distinct_titles, block_bytes
        )
        entries = reduce(
            DataFrame.union,
            (df for df in other_entries if df is not None),
            block_entries,
        )
        entries_bytes = estimate_output_bytes(
            query_vectors, f"(size(rare) + 1L) * {search.k * ENTRY_BYTES}"
        )
        dedup_col = "neighbor_title" if search.distinct_titles else "neighbor_key"
        return merge_top_k_entries(entries, search.k, dedup_col, entries_bytes)

    if common_tokens:
        representatives = materialize(representatives)
        if representatives.count() > _REPRESENTATIVE_BLOCKS * BLOCK_SIZE.get(
            corpus.sparkSession
        ):
            return search_and_merge(
                block_rows,
                search_buckets(query_vectors, representatives, search, has_hot_title),
                extra_entries,
            )
        representatives = fan_out(representatives, "key")
    n_tasks = estimate_task_count(
        query_vectors, get_in_memory_bytes(corpus if queries is None else queries)
    )
    return search_and_merge(
        block_rows.union(
            _build_representative_blocks(
                query_vectors, representatives, search, n_tasks
            )
        ),
        extra_entries,
    )


def _estimate_block_bytes(vectors: DataFrame) -> float:
    return estimate_output_bytes(
        vectors, f"size(rare) * ({SEAT_BYTES}L + {TERM_BYTES}L * size(terms))"
    )


def _build_salted_token_blocks(
    queries: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Build the rare-token blocks, salting those whose token is rare in the corpus but a hot key in the queries."""
    query_rows = build_rare_token_blocks(
        queries, offered=False, n_excluded=search.n_excluded
    )
    candidate_rows = build_rare_token_blocks(
        items, asks=False, n_excluded=search.n_excluded
    )
    salting = Salting(query_rows, ["block"])
    salted = salting.split(query_rows).unionByName(salting.replicate(candidate_rows))
    return salted.withColumn("block", xxhash64(*salting.join_keys)).drop("_salt")


def _build_representative_blocks(
    queries: DataFrame, representatives: DataFrame, search: SearchConfig, n_tasks: int
) -> DataFrame:
    """Build one block per task with all representatives and a hash partition of the queries, on common terms only."""
    queries, representatives = (
        df.withColumn("terms", col("common")) for df in (queries, representatives)
    )
    query_rows = assign_blocks(
        queries,
        f"pmod(xxhash64(key), {n_tasks})",
        asks=True,
        offered=False,
        n_excluded=search.n_excluded,
    )
    all_blocks_expr = f"explode(sequence(0L, {n_tasks - 1}L))"
    return query_rows.union(
        assign_blocks(
            representatives,
            all_blocks_expr,
            asks=False,
            offered=True,
            n_excluded=search.n_excluded,
        )
    )


def _scan(queries: DataFrame, corpus: DataFrame, search: SearchConfig) -> DataFrame:
    """Hash-partition the corpus into blocks and search each one using only the query tokens that occur in it."""
    n_blocks = max(1, math.ceil(corpus.count() / BLOCK_SIZE.get(corpus.sparkSession)))
    partitioned = corpus.withColumn("home", expr(f"pmod(xxhash64(key), {n_blocks})"))
    block_tokens = materialize(
        partitioned.selectExpr("home", "explode(terms.token) AS hash").distinct()
    )
    partial_queries = collect_vectors(
        join_tiled(
            queries.withColumn("hash", xxhash64("token")), block_tokens, ["hash"]
        ).drop("hash")
    )
    query_rows = assign_blocks(
        partial_queries, "home", asks=True, offered=False, n_excluded=search.n_excluded
    )
    candidate_rows = assign_blocks(
        partitioned, "home", asks=False, offered=True, n_excluded=search.n_excluded
    )
    entries = top_k_in_blocks(
        query_rows.union(candidate_rows), search.k, search.decimals
    ).selectExpr("key", "explode(entries) AS entry")
    return top_k(entries, ["key"], "entry", search.k).selectExpr(
        "key", "array(entry) AS entries"
    )
