"""Approximate top-k neighbors by cosine similarity of TF-IDF vectors built from full plots.

Plots have too many common terms for an exact search to scale linearly. Instead, each plot probes its terms in
descending weight order until little residual weight remains, and is compared with each term's *champion list*: the
plots in which that term has the highest weight. Every reported cosine is exact; only candidate selection is
approximate.

Search depth adapts to the measured error. A sample of plots is also searched exactly against all others. While the
loss on that sample is too high, the allowed residual weight is halved and the champion list size is quadrupled. This
converges to the exact search.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, xxhash64

from reelkin.functions.tokens import words
from reelkin.operators.blocks import top_k_in_blocks, merge_top_k_entries, assign_blocks
from reelkin.operators.ranking import row_number, top_k
from reelkin.operators.skew import fan_out
from reelkin.operators.vocabulary import with_rarity
from reelkin.settings import BLOCK_SIZE
from reelkin.sources.scratch import materialize

_DECIMALS = 12
_AUDIT_SAMPLE_SIZE = 400
_STANDARD_ERRORS = 3


def find_plot_neighbors(
    docs: DataFrame, k: int = 10, max_loss: float = 0.02, champions: int = 256
) -> DataFrame:
    """Return up to ``k`` neighbors (``neighbor_oid``) per ``doc_oid``, each with a positive ``cosine`` and a ``rank``.

    ``champions`` is the initial champion list size per term. The search deepens until the relative loss against the
    exact sum of cosines is at most ``max_loss``, with a margin of three standard errors.
    """
    vectors = build_plot_vectors(docs)
    exact_sums = materialize(
        _sum_cosines(_top_k_neighbors(_build_audit_blocks(vectors), k), "exact")
    )
    max_residual = 0.25
    while True:
        neighbors = materialize(
            _top_k_neighbors(
                _build_champion_blocks(vectors, champions, max_residual), k
            )
        )
        if _estimate_loss_bound(neighbors, exact_sums) <= max_loss + 10.0**-_DECIMALS:
            break
        champions = min(4 * champions, 1 << 30)
        max_residual = max_residual / 2
    ranked = neighbors.withColumn(
        "rank", row_number(["key"], "score DESC, neighbor_key")
    )
    return ranked.selectExpr(
        "key AS doc_oid",
        "rank",
        "neighbor_key AS neighbor_oid",
        "least(score, 1D) AS cosine",
    )


def build_plot_vectors(docs: DataFrame) -> DataFrame:
    """Build and materialize an L2-normalized TF-IDF vector per ``key``.

    ``terms`` holds only terms shared with other plots, by descending weight, with their document frequency
    (``holders``).
    """
    texts = fan_out(docs.selectExpr("doc_oid AS key", "plot"), "key")
    occurrences = texts.select("key", explode(words("plot")).alias("word"))
    term_counts = materialize(
        occurrences.groupBy("key", xxhash64("word").alias("token")).count()
    )
    n_plots = docs.where(col("plot").rlike(r"\p{L}")).count()
    weighted = (
        with_rarity(term_counts, n_plots)
        .where("idf > 0")
        .withColumn("weight", expr("count * idf"))
    )
    vectors = weighted.groupBy("key").agg(
        expr("sqrt(sum(weight * weight)) AS length"),
        expr(
            "sort_array(collect_list(struct(weight, token, holders)) FILTER (WHERE holders > 1), false) AS terms"
        ),
    )
    unit_terms_expr = "transform(terms, t -> struct(t.weight / length AS weight, t.token, t.holders)) AS terms"
    return materialize(vectors.selectExpr("key", unit_terms_expr))


def _top_k_neighbors(block_rows: DataFrame, k: int) -> DataFrame:
    return merge_top_k_entries(top_k_in_blocks(block_rows, k, _DECIMALS), k).where(
        "score > 0"
    )


def _sum_cosines(neighbors: DataFrame, output_col: str) -> DataFrame:
    return neighbors.groupBy("key").agg(F.sum("score").alias(output_col))


def _estimate_loss_bound(neighbors: DataFrame, exact_sums: DataFrame) -> float:
    """Return an upper confidence bound on the fraction of the exact cosine sum that ``neighbors`` misses."""
    compared = exact_sums.join(_sum_cosines(neighbors, "found"), "key", "left")
    loss_expr = "(exact - coalesce(found, 0))"
    bound_expr = f"(avg({loss_expr}) + {_STANDARD_ERRORS} * stddev_pop({loss_expr}) / sqrt(count(*))) / avg(exact)"
    return compared.selectExpr(f"if(count(*) = 0, 0D, {bound_expr})").first()[0]


def _build_audit_blocks(vectors: DataFrame) -> DataFrame:
    """Hash-partition all plots into blocks and replicate a query sample (the lowest key hashes) to every block."""
    n_blocks = max(1, math.ceil(vectors.count() / BLOCK_SIZE.get(vectors.sparkSession)))
    corpus = vectors.selectExpr("key", "key AS title", "terms")
    sample = fan_out(
        corpus.orderBy(F.hash("key"), "key").limit(_AUDIT_SAMPLE_SIZE), "key"
    )
    query_rows = assign_blocks(
        sample, f"explode(sequence(0L, {n_blocks - 1}L))", asks=True, offered=False
    )
    return query_rows.union(
        assign_blocks(
            corpus, f"pmod(xxhash64(key), {n_blocks})", asks=False, offered=True
        )
    )


def _build_champion_blocks(
    vectors: DataFrame, champions: int, max_residual: float
) -> DataFrame:
    """Build blocks that pair each plot with the champion lists of its highest-weighted terms.

    A plot probes terms until the remaining squared weights sum to at most ``max_residual``. A term's queries are split
    across ceil(document frequency / block size) blocks, and its champion list is replicated to each.
    """
    n_blocks_expr = f"int(ceil(holders / {BLOCK_SIZE.get(vectors.sparkSession)}))"
    residual_expr = "so_far.rest + weight * weight"
    n_probes_expr = (
        "aggregate(reverse(terms.weight), struct(0 AS n, 0D AS rest), "
        f"(so_far, weight) -> struct(so_far.n + int({residual_expr} > double({max_residual})) AS n, {residual_expr} AS rest)).n"
    )
    queries = vectors.selectExpr(
        "key",
        "key AS title",
        "terms",
        f"inline(slice(terms, 1, greatest({n_probes_expr}, 1)))",
    )
    champion_lists = top_k(
        vectors.selectExpr("key", "inline(terms)"),
        ["token"],
        "weight DESC, key",
        champions,
    )
    candidates = champion_lists.join(vectors.hint("merge"), "key").selectExpr(
        "*", "key AS title", f"explode(sequence(0, {n_blocks_expr} - 1)) AS part"
    )
    query_rows = assign_blocks(
        queries,
        f"xxhash64(token, pmod(hash(key), {n_blocks_expr}))",
        asks=True,
        offered=False,
    )
    return query_rows.union(
        assign_blocks(candidates, "xxhash64(token, part)", asks=False, offered=True)
    )
