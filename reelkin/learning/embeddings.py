"""Dense embeddings from a truncated SVD of the count matrix. Their dot products approximate token scores.

The SVD uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011), alternating between the count matrix
and its transpose. Both tall matrices stay distributed; only their small Gram matrices are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, first, sqrt

from reelkin.operators.bags import postings
from reelkin.operators.skew import fan_out, join_spread
from reelkin.sources.scratch import materialize

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EIGENVALUE_TOLERANCE = 1e-11

# Oversampling by a few dimensions makes the retained components converge much faster.
_OVERSAMPLING_DIMENSIONS = 16


def embed_bags(
    bags: DataFrame, dimensions: int = 32, tolerance: float = 0.02, max_iter: int = 10
) -> DataFrame:
    """Return an ``embedding`` per ``key``: its token counts projected onto the top ``dimensions`` singular vectors.

    Iteration stops when the relative gain in captured energy is at most ``tolerance``. Identical bags are
    deduplicated into one weighted matrix row, so they add no cost and get identical embeddings.
    """
    bags = materialize(
        bags.selectExpr(
            "key", "tokens", "unhex(sha2(to_json(sort_array(tokens)), 256)) AS bag"
        )
    )
    distinct_bags = bags.groupBy("bag").agg(
        first("tokens").alias("tokens"), sqrt(count("*")).alias("scale")
    )
    count_matrix = materialize(
        postings(fan_out(distinct_bags, "bag")).selectExpr(
            "bag", "token", "tf * scale AS cell"
        )
    )
    width = dimensions + _OVERSAMPLING_DIMENSIONS
    random_init_expr = (
        f"transform(sequence(1, {width}), i -> hash(i, token) / 2147483648D)"
    )
    bag_vectors = materialize(
        _compute_weighted_sums(
            count_matrix.withColumn("vector", expr(random_init_expr)), "bag", width
        )
    )
    bag_eigenvalues, eigenvectors = _compute_principal_axes(bag_vectors, width)
    for _ in range(max_iter):
        token_vectors = _multiply_by_count_matrix(
            count_matrix,
            bag_vectors,
            eigenvectors / np.sqrt(bag_eigenvalues),
            "token",
            width,
        )
        token_eigenvalues, eigenvectors = _compute_principal_axes(token_vectors, width)
        bag_vectors = _multiply_by_count_matrix(
            count_matrix,
            token_vectors,
            eigenvectors / np.sqrt(token_eigenvalues),
            "bag",
            width,
        )
        bag_eigenvalues, eigenvectors = _compute_principal_axes(bag_vectors, width)
        if (
            bag_eigenvalues[:dimensions].sum()
            <= (1 + tolerance) * token_eigenvalues[:dimensions].sum()
        ):
            break
    rotated = _multiply_by_local_matrix(
        bag_vectors, eigenvectors[:, :dimensions], dimensions
    )
    embeddings = rotated.join(distinct_bags.select("bag", "scale"), "bag").selectExpr(
        "bag", "transform(vector, x -> x / scale) AS embedding"
    )
    return join_spread(
        bags.select("key", "bag"), embeddings, ["bag"], "left"
    ).selectExpr(
        "key", f"coalesce(embedding, array_repeat(0D, {dimensions})) AS embedding"
    )


def _multiply_by_count_matrix(
    count_matrix: DataFrame,
    block: DataFrame,
    whitening_matrix: np.ndarray,
    output_key: str,
    width: int,
) -> DataFrame:
    """Multiply a block of vectors by the count matrix or its transpose, as if it had been orthonormalized first."""
    product = _compute_weighted_sums(
        join_spread(count_matrix, block, block.columns[:1]), output_key, width
    )
    return materialize(_multiply_by_local_matrix(product, whitening_matrix, width))


def _compute_weighted_sums(df: DataFrame, group_key: str, width: int) -> DataFrame:
    sum_exprs = ", ".join(f"sum(cell * get(vector, {i}))" for i in range(width))
    return df.groupBy(group_key).agg(expr(f"array({sum_exprs}) AS vector"))


def _compute_principal_axes(
    block: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negligible eigenvalues of the block's Gram matrix, largest first, and their eigenvectors."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(-1, width)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = block.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    totals = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    significant_indices = np.flatnonzero(
        eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues[-1]
    )[::-1]
    return eigenvalues[significant_indices], eigenvectors[:, significant_indices]


def _multiply_by_local_matrix(
    block: DataFrame, matrix: np.ndarray, width: int
) -> DataFrame:
    """Multiply each ``vector`` by a small matrix, padding the result with zeros to ``width``."""
    padded = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))

    @arrow_udf("array<double>")
    def multiply_vectors(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, len(padded)) @ padded
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * width, rows.ravel()
        )

    return block.withColumn("vector", multiply_vectors("vector"))
