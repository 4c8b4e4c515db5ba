"""Readers for the input tables at ``<data_dir>/<name>.parquet``: Parquet files, directories or versioned tables."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.schemas import TABLE_SCHEMAS
from reelkin.sources.filesystem import glob_exists
from reelkin.sources.scratch import read_materialized
from reelkin.sources.stored import VERSION_GLOB, StoredTable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    A versioned table, which may also be at ``<data_dir>/<name>``, takes precedence and is read at its latest committed
    version. Raises an error if the table is missing or has no committed version.
    """
    for path in (f"{data_dir}/{name}", f"{data_dir}/{name}.parquet"):
        if glob_exists(spark, f"{path}/{VERSION_GLOB}"):
            table = StoredTable(spark, path, TABLE_SCHEMAS[name])
            if not table.exists():
                raise FileNotFoundError(f"No load of the table at {path} has finished")
            return table.read()
    return read_materialized(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
