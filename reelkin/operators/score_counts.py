"""Statistics over all pairs of items with different titles, computed without enumerating the pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, try_divide

from reelkin.operators.bags import postings
from reelkin.operators.blocks import compute_histogram_corrections
from reelkin.operators.signatures import (
    SIGNATURE_EXPR,
    CommonTokens,
    enumerate_buckets,
    build_count_vectors,
    build_rare_token_blocks,
    grow_bucket_prefixes,
)
from reelkin.operators.skew import fan_out, join_spread
from reelkin.sources.scratch import materialize

# With billions of items, intermediate pair counts overflow 64-bit integers.
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def compute_score_histogram(bags: DataFrame) -> DataFrame:
    """Return the exact number of pairs (``n_pairs``) for each observed ``score``, including zero.

    All pairs are first counted using only their common tokens. Pairs that also share a rare token are then
    reassigned to their true score within that token's block.
    """
    vectors = materialize(build_count_vectors(bags.where("title IS NOT NULL")))
    items = CommonTokens.of(vectors).split(vectors)
    base_counts = _count_pairs_by_common_tokens(
        items.selectExpr("key", "title", "common", SIGNATURE_EXPR)
    )
    counts = base_counts.unionByName(
        compute_histogram_corrections(build_rare_token_blocks(items))
    ).groupBy("score")
    return counts.agg(F.sum("n_pairs").cast("bigint").alias("n_pairs")).where(
        "n_pairs > 0"
    )


def _count_pairs_by_common_tokens(items: DataFrame) -> DataFrame:
    """Compute signed pair counts per score using inclusion-exclusion over buckets.

    Represent a pair's score s as z^s. This equals the product of 1 + (z^p - 1) over its shared tokens, where p is the
    product of the two token counts. The expansion has one term per subset of those tokens, that is, per bucket
    containing both items. The sum of z^s over all pairs therefore needs only the bucket sizes, and its coefficients
    are the histogram. Subtracting the same sum within each duplicate title excludes pairs with the same title.
    """
    duplicate_titles = items.groupBy("title").count().where("count > 1").select("title")
    same_title_items = join_spread(
        items.select("key", "title", "signature", "common"),
        duplicate_titles,
        ["title"],
        "left_semi",
    )
    scoped = items.select("signature", "common").unionByName(
        same_title_items.drop("key"), allowMissingColumns=True
    )
    signatures = scoped.groupBy("title", "signature").agg(
        first("common").alias("common"), count("*").alias("n")
    )
    count_patterns = (
        enumerate_buckets(
            fan_out(
                grow_bucket_prefixes(signatures, "sum(if(title IS NULL, n, 0)) > 1"),
                "signature",
            )
        )
        .groupBy("title", "bucket", col("weights").cast("array<int>").alias("counts"))
        .agg(F.sum("n").alias("n"))
        .groupBy("title", "bucket")
        .agg(expr("collect_list(struct(counts, n)) AS kinds"))
    )
    # `kinds` has one entry per distinct token-count pattern in a bucket, so the bag length bounds its size.
    pair_counts = (
        count_patterns.selectExpr("title", "kinds", "posexplode(kinds) AS (pos, a)")
        .selectExpr(
            "title", "a", "posexplode(slice(kinds, pos + 1, size(kinds))) AS (gap, b)"
        )
        .where("gap > 0 OR a.n > 1")
        .selectExpr(
            "sort_array(zip_with(a.counts, b.counts, (x, y) -> x * y)) AS products",
            f"CAST(a.n AS {_WIDE_DECIMAL_TYPE}) * if(gap = 0, a.n - 1, 2 * b.n) * if(title IS NULL, 1, -1) AS doubled",
        )
        .groupBy("products")
        .agg(expr(f"CAST(sum(doubled) / 2 AS {_WIDE_DECIMAL_TYPE}) AS pairs"))
    )
    polynomial_expr = (
        "aggregate(products, array(1L), (so_far, p) -> "
        "zip_with(array_repeat(0L, p) || so_far, so_far, (raised, plain) -> raised - coalesce(plain, 0L)))"
    )
    terms = pair_counts.selectExpr(
        "pairs", f"posexplode({polynomial_expr}) AS (score, coefficient)"
    )
    return terms.selectExpr("double(score) AS score", "pairs * coefficient AS n_pairs")


def count_pairs_by_threshold(
    bags: DataFrame, min_scores: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Return exact counts of all pairs (``n_all_pairs``) and of those at or above each ``min_score`` (``n_pairs``)."""
    count_exprs = (
        f"struct({threshold:d} AS min_score, sum(if(score >= {threshold:d}, n_pairs, 0)) AS n)"
        for threshold in min_scores
    )
    totals = compute_score_histogram(bags).selectExpr(
        "sum(n_pairs) AS n_all", f"array({', '.join(count_exprs)}) AS reached"
    )
    return totals.selectExpr("n_all", "inline(reached)").selectExpr(
        "min_score", "coalesce(n_all, 0) AS n_all_pairs", "coalesce(n, 0) AS n_pairs"
    )


def compute_score_totals(bags: DataFrame) -> DataFrame:
    """Compute ``n_pairs``, ``score_sum`` and ``mean_score`` for each titled item against all items with other titles.

    The dot product is linear, so each item is scored once, against the sum of those items' vectors.
    """
    # Append an empty sentinel token to every item; its total counts partners. Prefix real tokens to avoid collisions.
    tokens_expr = (
        "array_append(transform(tokens, token -> concat(':', token)), '') AS tokens"
    )
    terms = postings(
        materialize(bags)
        .where("title IS NOT NULL")
        .selectExpr("key", "title", tokens_expr)
    )
    title_totals = terms.groupBy("title", "token").agg(
        F.sum("tf").alias("in_title"), count("*").alias("bearers")
    )
    catalog_totals = terms.groupBy("token").agg(F.sum("tf").alias("in_catalog"))
    joined = join_spread(
        terms,
        title_totals.where("bearers > 1").drop("bearers"),
        ["title", "token"],
        "left",
    )
    contributions = join_spread(joined, catalog_totals, ["token"]).withColumn(
        "part", expr("tf * (in_catalog - coalesce(in_title, tf))")
    )
    item_totals = contributions.groupBy("key", "title").agg(
        expr("sum(if(token = '', part, 0)) AS n_pairs"),
        expr("sum(if(token = '', 0, part)) AS score_sum"),
    )
    return item_totals.withColumn("mean_score", try_divide("score_sum", "n_pairs"))
