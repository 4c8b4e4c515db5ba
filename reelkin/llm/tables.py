"""Reader for corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
