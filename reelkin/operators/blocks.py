"""Pairwise vector similarity within blocks.

Each row assigns a vector (``key``, ``title``, ``terms``) to a ``block`` as a query (``asks``) or a candidate
(``offered``). Either all rows in a block have both roles or none does. Spark partitions the rows by block; a task
scores each block as a small matrix and emits only the selected matches, so candidate pairs are never materialized as
rows. Callers must bound the number of candidates per block. Queries are streamed, so their number is not limited.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from reelkin.operators import block_kernels
from reelkin.operators.skew import fan_out, estimate_task_count

cloudpickle.register_pickle_by_value(block_kernels)

# Approximate in-memory sizes of a block row without its terms, of one term, and of one neighbor list entry.
SEAT_BYTES, TERM_BYTES, ENTRY_BYTES = 176, 16, 80


def assign_blocks(
    vectors: DataFrame, block_expr: str, asks: bool, offered: bool, n_excluded: int = 1
) -> DataFrame:
    """Assign vectors to blocks using ``block_expr``, a scalar or generator SQL expression.

    A query never matches its own title or, if the vectors have an ``excluded`` column, the titles listed there.
    """
    excluded_expr = "excluded" if "excluded" in vectors.columns else "array(title)"
    title_expr = "title" if "title" in vectors.columns else "NULL"
    return vectors.selectExpr(
        "*",
        f"xxhash64({title_expr}) AS title_hash",
        f"array({', '.join(f'xxhash64(get({excluded_expr}, {i}))' for i in range(n_excluded))}) AS excluded_hashes",
        "terms.token AS tokens",
        "terms.weight AS weights",
    ).selectExpr(
        f"{block_expr} AS block",
        f"{asks} AS asks",
        f"{offered} AS offered",
        f"{title_expr} AS title",
        f"{'size(rare)' if 'rare' in vectors.columns else 0} AS n_rare",
        *("key", "title_hash", "excluded_hashes", "tokens", "weights"),
    )


def top_k_in_blocks(
    block_rows: DataFrame,
    k: int,
    decimals: int,
    distinct_titles: bool = False,
    n_bytes: float = 0,
) -> DataFrame:
    """Return each query row's ``key`` and up to ``k`` top ``entries``, ranked by score, then title and key.

    Scores are compared to ``decimals`` places. ``n_bytes`` is the size of ``block_rows``, if known.
    """
    key_type, title_type = _get_key_and_title_types(block_rows)
    entry_type = f"struct<cost:double, neighbor_title:{title_type}, neighbor_key:{key_type}, score:double>"
    kernel = partial(
        block_kernels.best_per_seat,
        k=k,
        decimals=decimals,
        distinct_titles=distinct_titles,
    )
    return _partition_by_block(block_rows, n_bytes).mapInArrow(
        kernel, f"key {key_type}, entries array<{entry_type}>"
    )


def merge_top_k_entries(
    neighbor_lists: DataFrame,
    k: int,
    dedup_field: str = "neighbor_key",
    n_bytes: float = 0,
) -> DataFrame:
    """Merge each key's ``entries`` lists into its top ``k`` ranked rows, keeping the best entry per ``dedup_field``.

    Assumes only a few lists per key. ``n_bytes`` is the size of ``neighbor_lists``, if known.
    """
    by_key = fan_out(neighbor_lists, "key", n_bytes=n_bytes).groupBy("key")
    merged = by_key.agg(expr("sort_array(flatten(collect_list(entries))) AS entries"))
    top_k_expr = f"transform(slice(array_distinct(keys), 1, {k}), neighbor -> entries[int(array_position(keys, neighbor)) - 1])"
    ranked = merged.selectExpr(
        "key",
        f"posexplode(transform(array(entries.{dedup_field}), keys -> {top_k_expr})[0])",
    )
    return ranked.selectExpr(
        "key", "pos + 1 AS rank", "col.neighbor_key", "col.neighbor_title", "col.score"
    )


def find_similar_pairs_in_blocks(
    block_rows: DataFrame, threshold: float, as_overlap: bool
) -> DataFrame:
    """Return the unique pairs in rare-token blocks that score at least ``threshold``, with the lower title first."""
    key_type, title_type = _get_key_and_title_types(block_rows)
    kernel = partial(
        block_kernels.pairs_from_threshold, threshold=threshold, as_overlap=as_overlap
    )
    return _partition_by_block(block_rows).mapInArrow(
        kernel,
        f"key {key_type}, neighbor_key {key_type}, title {title_type}, neighbor_title {title_type}, score double",
    )


def score_all_pairs_in_blocks(block_rows: DataFrame) -> DataFrame:
    """Return ``title_i``, ``title_j`` and ``score`` for each block's query-candidate pairs with ``title_i < title_j``."""
    return _partition_by_block(block_rows).mapInArrow(
        block_kernels.all_scores, "title_i string, title_j string, score double"
    )


def compute_histogram_corrections(block_rows: DataFrame) -> DataFrame:
    """Return signed ``n_pairs`` deltas per ``score`` that move pairs sharing a rare token to their full-score bin."""
    return _partition_by_block(block_rows).mapInArrow(
        block_kernels.score_shifts, "score double, n_pairs bigint"
    )


def _partition_by_block(block_rows: DataFrame, n_bytes: float = 0) -> DataFrame:
    n_partitions = estimate_task_count(block_rows, n_bytes)
    partitioned = block_rows.repartitionById(
        n_partitions, expr(f"int(pmod(block, {n_partitions}))")
    )
    return partitioned.sortWithinPartitions("block", desc("offered"), "title", "key")


def _get_key_and_title_types(block_rows: DataFrame) -> tuple[str, str]:
    return (
        block_rows.schema["key"].dataType.simpleString(),
        block_rows.schema["title"].dataType.simpleString(),
    )
