"""Splitting of tokens into rare and common, which enables exact scoring without an all-pairs comparison.

Joining items on their tokens is quadratic, because a genre is shared by a large part of the catalog. Instead:

* A *rare* token occurs in a bounded number of items. These form a block (see :mod:`reelkin.operators.blocks`), in
  which they are scored directly, at a bounded cost per item.
* An item's *common* tokens and their weights form its *signature*. Items that share no rare token are scored by their
  signatures alone. Each subset of a signature identifies a *bucket*; any two items co-occur in the bucket of exactly
  the common tokens they share, and items with equal weights are interchangeable within a bucket.

Top-k lists, threshold joins and score histograms can then be computed per bucket instead of per pair. The larger the
catalog, the more of an item's tokens are common, and n tokens have 2^n subsets. Buckets are therefore extended one
token at a time, and only while they contain a pair: an item is in about as many buckets as it has token sets in common
with other items. The frequency threshold between rare and common affects only the cost, never the result.

A *vector* is a row with ``terms``, an array of ``token`` (a 64-bit hash) and ``weight`` structs, sorted by token.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, concat, expr

from reelkin.operators.blocks import assign_blocks
from reelkin.operators.skew import join_spread, materialize_if_large
from reelkin.settings import BLOCK_SIZE, INLINE_TOKENS, ROWS_PER_TASK
from reelkin.sources.scratch import materialize

SIGNATURE_EXPR = "concat(string(common.token), xxhash64(common.weight)) AS signature"
DOT_PRODUCT_EXPR = "aggregate(zip_with(weights, neighbor_weights, (a, b) -> a * b), 0D, (total, part) -> total + part)"

# Maximum signature length for enumerating all subsets in a single pass.
_MAX_ENUMERATED_TOKENS = 16
# Subsets per row up to which enumeration is cheaper than prefix growth, before and after the first level respectively.
_LISTED_PER_SIGNATURE, _LISTED_PER_STEM = 128, 8


def build_count_vectors(bags: DataFrame) -> DataFrame:
    """Replace each bag's ``tokens`` with ``terms``, weighting each token by its count."""
    count_expr = "double(size(hashes) - size(array_remove(hashes, token)))"
    terms_expr = f"transform(sort_array(array_distinct(hashes)), token -> struct(token, {count_expr} AS weight)) AS terms"
    hashed = bags.selectExpr(
        "* EXCEPT (tokens)", "transform(tokens, token -> xxhash64(token)) AS hashes"
    )
    return hashed.selectExpr("* EXCEPT (hashes)", terms_expr)


def collect_vectors(token_weights: DataFrame) -> DataFrame:
    """Aggregate ``token`` and ``weight`` rows into vectors, grouping by all other columns. Null tokens are ignored."""
    term_expr = "if(token IS NULL, NULL, struct(xxhash64(token) AS token, double(weight) AS weight))"
    group_keys = [
        name for name in token_weights.columns if name not in ("token", "weight")
    ]
    return token_weights.groupBy(*group_keys).agg(
        expr(f"sort_array(collect_list({term_expr})) AS terms")
    )


@dataclass(frozen=True)
class CommonTokens:
    """The common tokens of a corpus, stored as ``values`` if few enough to inline in a filter, else as a ``table``."""

    values: tuple[int, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def of(cls, vectors: DataFrame) -> "CommonTokens":
        """Find the tokens whose document frequency exceeds the block size."""
        spark = vectors.sparkSession
        doc_frequencies = (
            vectors.selectExpr("explode(terms.token) AS token").groupBy("token").count()
        )
        common_tokens = doc_frequencies.where(
            f"count > {BLOCK_SIZE.get(spark)}"
        ).select("token")
        token_rows = common_tokens.take(INLINE_TOKENS.get(spark) + 1)
        if len(token_rows) > INLINE_TOKENS.get(spark):
            return cls(table=materialize(common_tokens))
        return cls(tuple(row.token for row in token_rows))

    def __bool__(self) -> bool:
        return bool(self.values) or self.table is not None

    def split(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's ``rare`` and ``common`` terms, and move the common ones to the end of ``terms``."""
        if not self:
            return vectors.selectExpr(
                "*", "terms AS rare", "slice(terms, 1, 0) AS common"
            )
        if self.table is None:
            is_common = (
                f"term.token IN ({', '.join(f'{value}L' for value in self.values)})"
            )
            split_vectors = vectors.selectExpr(
                "*",
                f"filter(terms, term -> NOT {is_common}) AS rare",
                f"filter(terms, term -> {is_common}) AS common",
            )
        else:
            common_terms = join_spread(
                vectors.selectExpr("key", "inline(terms)"),
                self.table,
                ["token"],
                "left_semi",
            )
            common_by_key = common_terms.groupBy("key").agg(
                expr("sort_array(collect_list(struct(token, weight))) AS common")
            )
            joined = vectors.join(common_by_key.hint("merge"), "key", "left")
            joined = joined.withColumn("common", expr("coalesce(common, array())"))
            split_vectors = materialize(
                joined.withColumn("rare", array_except("terms", "common"))
            )
        return split_vectors.withColumn("terms", concat("rare", "common"))


def build_rare_token_blocks(
    items: DataFrame, asks: bool = True, offered: bool = True, n_excluded: int = 1
) -> DataFrame:
    """Assign each split vector to the blocks of its rare tokens."""
    return assign_blocks(items, "explode(rare.token)", asks, offered, n_excluded)


def grow_bucket_prefixes(signatures: DataFrame, keep_condition: str) -> DataFrame:
    """Extend bucket prefixes one token at a time until few enough subsets remain for :func:`enumerate_buckets`.

    A *prefix* is a row in one ``bucket``, with its ``weights`` there and the ``common`` terms that can still be added.
    ``keep_condition`` is a boolean SQL aggregate over a bucket's rows. A bucket that fails it is pruned along with all
    its extensions, so if the condition fails for a set of rows, it must also fail for every subset of them.
    """
    frontier = materialize_if_large(signatures).selectExpr(
        "*", "X'' AS bucket", "CAST(array() AS array<double>) AS weights"
    )
    completed_levels = []
    while not _can_enumerate_buckets(
        frontier, _LISTED_PER_STEM if completed_levels else _LISTED_PER_SIGNATURE
    ):
        completed_levels.append(frontier.withColumn("common", F.slice("common", 1, 0)))
        extended = frontier.selectExpr(
            "*", "posexplode(common) AS (pos, term)"
        ).selectExpr(
            "* EXCEPT (bucket, weights, common, pos, term)",
            f"{_extend_bucket_key('bucket', 'term.token')} AS bucket",
            "array_append(weights, term.weight) AS weights",
            "slice(common, pos + 2, size(common)) AS common",
        )
        retained_buckets = (
            extended.groupBy("bucket")
            .agg(expr(keep_condition).alias("useful"))
            .where("useful")
            .select("bucket")
        )
        frontier = materialize(
            join_spread(extended, retained_buckets, ["bucket"], "left_semi")
        )
    return reduce(DataFrame.unionByName, completed_levels, frontier)


def enumerate_buckets(prefixes: DataFrame) -> DataFrame:
    """Expand each :func:`grow_bucket_prefixes` row into a ``bucket`` and ``weights`` per subset of its ``common``."""
    extended_expr = f"struct({_extend_bucket_key('s.bucket', 't.token')} AS bucket, array_append(s.weights, t.weight) AS weights)"
    subsets_expr = f"aggregate(common, array(struct(bucket, weights)), (so_far, t) -> so_far || transform(so_far, s -> {extended_expr}))"
    return prefixes.selectExpr(
        "* EXCEPT (common, bucket, weights)", f"inline({subsets_expr})"
    )


def _can_enumerate_buckets(prefixes: DataFrame, subsets_per_row: int) -> bool:
    n_rows, max_tokens, n_subsets = prefixes.selectExpr(
        "count(*)", "max(size(common))", "sum(pow(2, size(common)))"
    ).first()
    budget = 4 * ROWS_PER_TASK.get(prefixes.sparkSession) + subsets_per_row * n_rows
    return not n_rows or (max_tokens <= _MAX_ENUMERATED_TOKENS and n_subsets <= budget)


def _extend_bucket_key(bucket: str, token: str) -> str:
    """Return a SQL expression that appends a token to a bucket key."""
    return f"concat({bucket}, unhex(hex({token})))"
