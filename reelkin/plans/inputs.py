"""Input loaders and default parameters shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.bags import tokens_from_arrays, tokens_from_json_columns
from reelkin.operators.baskets import (
    STAGE_ROUTE,
    get_baskets_for_route,
    get_requested_seeds,
)
from reelkin.operators.pair_store import from_storage_schema
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.stored import StoredTable
from reelkin.sources.tables import read_table, read_tables

DEFAULT_TITLE = "A Bell for Oskavane"
DEFAULT_SEEDS = (DEFAULT_TITLE, "Marrowick's Lantern")


def load_film_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load token bags for the films that have credits."""
    return tokens_from_json_columns(
        *read_tables(spark, data_dir, "films", "film_credits")
    )


def load_doc_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load token bags for the documents."""
    return tokens_from_arrays(read_table(spark, data_dir, "film_docs"))


def load_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pair table used for serving."""
    return from_storage_schema(read_table(spark, data_dir, "stored_pairs"))


def load_seed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendation requests that have one to three seeds."""
    return get_requested_seeds(read_table(spark, data_dir, "basket_requests"))


def load_staged_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the baskets submitted for validation."""
    return get_baskets_for_route(
        read_table(spark, data_dir, "basket_requests"), STAGE_ROUTE
    ).select("basket_id", "titles")


def create_table_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Copy an input table to a new versioned table and return its path, for jobs that modify their table."""
    table_dir = new_scratch_path(spark, table_name)
    StoredTable(spark, table_dir).replace(read_table(spark, data_dir, table_name))
    return table_dir
