"""Cluster items by token similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelkin.learning.embeddings import embed_bags
from reelkin.operators.bags import postings
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize


def cluster_bags(
    bags: DataFrame, k: int = 20, max_iter: int = 10, seed: int = 0
) -> DataFrame:
    """Return each ``key``'s zero-based ``cluster`` and the ``squared_distance`` of its token counts to the centroid.

    K-means runs on the full token counts, projected onto the top ``k`` singular vectors. This preserves the separation
    between ``k`` clusters (Drineas et al., 2004) and removes noise that would trap each initial centroid in a
    singleton cluster. Distances are then computed on the original counts.
    """
    bags = materialize(bags.select("key", "tokens"))
    if bags.where("size(tokens) > 0").isEmpty():
        return bags.selectExpr("key", "0 AS cluster", "0D AS squared_distance")
    points = materialize(
        embed_bags(bags, k).select(
            "key", array_to_vector("embedding").alias("features")
        )
    )
    # Unlike the block solver, the row solver handles fewer than k distinct points.
    model = KMeans(
        k=k, maxIter=max_iter, seed=seed, solver="row", predictionCol="cluster"
    ).fit(points)
    return compute_centroid_distances(
        materialize(bags.join(model.transform(points).drop("features"), "key"))
    )


def compute_centroid_distances(clustered_bags: DataFrame) -> DataFrame:
    """Compute each bag's squared distance to its ``cluster`` centroid, as |x|^2 - 2 x.mean + |mean|^2."""
    terms = postings(clustered_bags, keep_empty=True)
    token_totals = terms.groupBy("cluster", "token").agg(F.sum("tf").alias("total"))
    with_cluster_sizes = join_spread(
        token_totals, clustered_bags.groupBy("cluster").count(), ["cluster"]
    )
    centroids = materialize(
        with_cluster_sizes.selectExpr(
            "cluster", "token", "coalesce(total / count, 0D) AS mean"
        )
    )
    squared_norms = centroids.groupBy("cluster").agg(
        expr("sum(mean * mean) AS mean_length")
    )
    terms_by_bag = join_spread(terms, centroids, ["cluster", "token"], "left").groupBy(
        "key", "cluster"
    )
    distance_parts = join_spread(
        terms_by_bag.agg(expr("coalesce(sum(tf * (tf - 2 * mean)), 0D) AS own")),
        squared_norms,
        ["cluster"],
    )
    return distance_parts.selectExpr(
        "key", "cluster", "greatest(own + mean_length, 0D) AS squared_distance"
    )
