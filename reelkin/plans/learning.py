"""Queries that fit a model and return its predictions or learned values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.functions.clock import timestamp_ntz_literal
from reelkin.learning.clusters import cluster_bags
from reelkin.learning.embeddings import embed_bags
from reelkin.learning.field_weights import fit_field_weights
from reelkin.learning.genres import predict_genres
from reelkin.learning.visitors import recommend_to_visitors
from reelkin.operators.bags import film_names
from reelkin.plans.inputs import load_film_bags, load_seed_baskets
from reelkin.sources.tables import read_table, read_tables


def film_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster films by token similarity."""
    return cluster_bags(load_film_bags(spark, data_dir), k).withColumnRenamed(
        "key", "id"
    )


def film_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute dense, low-dimensional film embeddings whose dot products approximate the token scores."""
    return embed_bags(load_film_bags(spark, data_dir), dimensions).withColumnRenamed(
        "key", "id"
    )


def genre_from_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary genre from its plot and include the actual genre where available."""
    return predict_genres(read_table(spark, data_dir, "film_docs"))


def visitor_recommend(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Recommend twelve new titles per visitor, training on baskets requested before the cutoff date."""
    return recommend_to_visitors(
        load_seed_baskets(spark, data_dir).where(
            col("requested_at") < timestamp_ntz_literal(before)
        )
    )


def field_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scoring weights for shared keywords, cast, director and genres from the logged baskets."""
    names = film_names(*read_tables(spark, data_dir, "films", "film_credits"))
    return fit_field_weights(
        names, *read_tables(spark, data_dir, "stored_pairs", "basket_requests")
    )
