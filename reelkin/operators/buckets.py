"""Top-k search on common tokens only, using the buckets from :mod:`reelkin.operators.signatures`.

Only the top members of each bucket, ordered by title and key, are candidates (the ``leaders`` column). This pruning is
exact: a neighbor that shares only common tokens is in the bucket for exactly those tokens, and every member ranked
above it there scores at least as high and wins the tie-break. It is therefore either a candidate or outside the top k.
The bucket for the empty token set supplies the zero scores.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, monotonically_increasing_id, xxhash64

from reelkin.operators.blocks import ENTRY_BYTES
from reelkin.operators.ranking import row_number, top_k
from reelkin.operators.signatures import (
    DOT_PRODUCT_EXPR,
    SIGNATURE_EXPR,
    enumerate_buckets,
    grow_bucket_prefixes,
)
from reelkin.operators.skew import (
    estimate_output_bytes,
    fan_out,
    fits_broadcast,
    join_spread,
    materialize_if_large,
)
from reelkin.sources.scratch import materialize

# Keep buckets with at least one query and one member, unless all members share a title that every query excludes.
_HAS_A_MATCH = "count(asker) BETWEEN 1 AND count(*) - 1 AND (count(title) < count(*) OR min(title) < max(title))"

# Approximate in-memory size of one bucket row.
_BUCKET_ROW_BYTES = 128
# Number of copies of each candidate held in a task's hash tables and sort buffers during ranking.
_RANKING_COPIES = 5


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a search that returns ``k`` items per query after excluding up to ``n_excluded`` titles.

    Scores are compared to ``decimals`` places. With ``distinct_titles``, only the best item per title is kept.
    """

    k: int
    n_excluded: int = 1
    decimals: int = 0
    distinct_titles: bool = False

    @property
    def per_title(self) -> int:
        """Maximum number of results with the same title."""
        return 1 if self.distinct_titles else self.k

    @property
    def enough_titles(self) -> int:
        """Number of distinct titles that guarantees ``k`` results after exclusions."""
        return self.k + self.n_excluded

    @property
    def enough_rows(self) -> int:
        """Number of rows that guarantees ``k`` results after exclusions, given at most ``k`` rows per title."""
        return self.k * (self.n_excluded + 1)


def limit_group_members(
    members: DataFrame, keys: list[str], config: SearchConfig, has_hot_title: bool
) -> DataFrame:
    """Keep enough of each group's top members, ordered by title and key, to answer any query.

    Spark applies each rank limit before its shuffle, so large groups are pruned on the map side.
    """
    if has_hot_title:
        members = top_k(members, [*keys, "title"], "key", config.per_title)
    title_rank = expr(
        f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY title)"
    )
    members = members.withColumn("title_rank", title_rank).where(
        f"title_rank <= {config.enough_titles}"
    )
    members = top_k(members, [*keys, "title"], "key", config.per_title)
    return top_k(members, keys, "title, key", config.enough_rows).drop("rank")


def search_buckets(
    queries: DataFrame, members: DataFrame, config: SearchConfig, has_hot_title: bool
) -> DataFrame:
    """Return each query's ``key`` and its top ``entries`` from ``members``, scored on their ``common`` terms."""
    queries = queries.selectExpr("key", "excluded", "common", SIGNATURE_EXPR)
    signatures = _get_query_signatures(queries)
    combined = members.select("common", "title", "key").unionByName(
        signatures.drop("signature"), allowMissingColumns=True
    )
    prefixes = grow_bucket_prefixes(combined, _HAS_A_MATCH)
    top_members = _get_top_bucket_members(
        prefixes.where("asker IS NULL").drop("asker"), config, has_hot_title
    )
    query_prefixes = prefixes.where("asker IS NOT NULL").drop("title", "key")
    shortlists = _build_shortlists(query_prefixes, top_members, config).join(
        signatures.select("asker", "signature"), "asker"
    )
    return join_spread(queries.drop("common"), shortlists, ["signature"]).selectExpr(
        "key",
        "filter(entries, entry -> NOT array_contains(excluded, entry.neighbor_title)) AS entries",
    )


def _get_query_signatures(queries: DataFrame) -> DataFrame:
    """Return distinct signatures with an id (``asker``) and a ``title`` excluded by all their queries, or null."""
    exclusions = queries.selectExpr(
        "signature", "common", "try_element_at(excluded, 1) AS title"
    )
    signatures = exclusions.groupBy("signature").agg(
        first("common").alias("common"),
        expr(
            "if(count(title) = count(*) AND min(title) = max(title), min(title), NULL) AS title"
        ),
    )
    return materialize(signatures.withColumn("asker", monotonically_increasing_id()))


def _estimate_bucket_bytes(prefixes: DataFrame) -> float:
    return estimate_output_bytes(
        prefixes, f"pow(2, size(common)) * {_BUCKET_ROW_BYTES}"
    )


def _get_top_bucket_members(
    prefixes: DataFrame, config: SearchConfig, has_hot_title: bool
) -> DataFrame:
    """Collect the top members (``leaders``) per bucket and weight vector (``kind``). ``enough`` flags full lists."""
    bucketed = enumerate_buckets(
        fan_out(prefixes, "key", n_bytes=_estimate_bucket_bytes(prefixes))
    ).withColumn("kind", xxhash64("weights"))
    top_members = (
        limit_group_members(bucketed, ["bucket", "kind"], config, has_hot_title)
        .groupBy("bucket", "kind")
        .agg(
            expr("first(weights) AS neighbor_weights"),
            expr(
                "collect_list(struct(title AS neighbor_title, key AS neighbor_key)) AS leaders"
            ),
            expr(
                f"max(title_rank) = {config.enough_titles} OR count(*) = {config.enough_rows} AS enough"
            ),
        )
    )
    return materialize(top_members.withColumn("kind", monotonically_increasing_id()))


def _build_shortlists(
    prefixes: DataFrame, top_members: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return just enough top ``entries`` per signature id (``asker``) to answer any query with that signature."""
    probe_bytes = _estimate_bucket_bytes(prefixes)
    probes = enumerate_buckets(fan_out(prefixes, "asker", n_bytes=probe_bytes))
    bucket_stats = materialize(
        top_members.selectExpr("* EXCEPT (leaders)", "size(leaders) AS n_leaders")
    )
    score_exprs = (
        f"{DOT_PRODUCT_EXPR} AS score",
        f"0 - rint(score * 1e{config.decimals}D) AS cost",
    )
    matches = join_spread(probes, bucket_stats, ["bucket"]).selectExpr(
        "asker", "kind", "enough", "n_leaders", *score_exprs
    )
    if not fits_broadcast(bucket_stats):
        matches = fan_out(matches, "asker", n_bytes=probe_bytes)
    # If one bucket can fill the result list on its own, all lower-scoring buckets can be pruned.
    matches = matches.withColumn(
        "bar", expr("min(if(enough, cost, 0D)) OVER (PARTITION BY asker)")
    )
    matches = materialize_if_large(
        matches.where("cost <= bar").select(
            "asker", "kind", "n_leaders", "score", "cost"
        )
    )
    ranking_bytes = estimate_output_bytes(
        matches, f"n_leaders * {_RANKING_COPIES * ENTRY_BYTES}L"
    )
    candidates = (
        fan_out(
            join_spread(matches, top_members, ["kind"]), "asker", n_bytes=ranking_bytes
        )
        .selectExpr("asker", "score", "cost", "inline(leaders)")
        .groupBy("asker", "neighbor_title", "neighbor_key")
        .agg(F.max("score").alias("score"), F.min("cost").alias("cost"))
    )
    order = "cost, neighbor_title, neighbor_key"
    running_title_count = f"count_if(rank = 1) OVER (PARTITION BY asker ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return (
        top_k(
            candidates,
            ["asker", "neighbor_title"],
            "cost, neighbor_key",
            config.per_title,
        )
        .withColumns(
            {
                "n_rows": row_number(["asker"], order),
                "n_titles": expr(running_title_count),
            }
        )
        .where(f"n_rows <= {config.enough_rows} AND n_titles <= {config.enough_titles}")
        .groupBy("asker")
        .agg(
            expr(
                "collect_list(struct(cost, neighbor_title, neighbor_key, score)) AS entries"
            )
        )
    )
