"""Queries that export a table and read the written files back."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.catalog import export_documents
from reelkin.schemas import FILMS, STORED_PAIR_SCHEMA
from reelkin.sources import files
from reelkin.sources.deliveries import read_listings
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table


def doc_collection_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_files: int | None = None,
) -> DataFrame:
    """Export the documents in their nested form, with one JSON array per file."""
    output_dir = output_dir or new_scratch_path(spark, "documents")
    return export_documents(
        read_table(spark, data_dir, "film_docs"), output_dir, n_files
    ).rows


ALL_DOCUMENTS_SQL = "SELECT * FROM film_docs"


def listings_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listings as CSV that round-trips losslessly through the catalog reader."""
    output_dir = output_dir or new_scratch_path(spark, "listings")
    files.write_csv(read_table(spark, data_dir, "film_listings"), output_dir)
    return read_listings(spark, output_dir)


ALL_LISTINGS_SQL = "SELECT * FROM film_listings"


def titles_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog titles as text, one per line."""
    output_dir = output_dir or new_scratch_path(spark, "titles")
    files.write_text_column(read_table(spark, data_dir, "films"), "title", output_dir)
    return spark.read.text(output_dir).toDF("title")


TITLE_LINES_SQL = "SELECT translate(title, chr(13) || chr(10), '  ') AS title FROM films WHERE title IS NOT NULL"


def pairs_jsonl_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the pair table as JSON Lines."""
    output_dir = output_dir or new_scratch_path(spark, "scores")
    files.write_jsonl(read_table(spark, data_dir, "stored_pairs"), output_dir)
    return files.read_jsonl(spark, output_dir, STORED_PAIR_SCHEMA)


ALL_PAIRS_SQL = "SELECT * FROM stored_pairs"


def catalog_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the catalog in the given format, overwriting the target table."""
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    files.overwrite_table(read_table(spark, data_dir, "films"), output_dir, file_format)
    return spark.read.load(output_dir, file_format, FILMS)


ALL_FILMS_SQL = "SELECT * FROM films"
