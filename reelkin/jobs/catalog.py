"""Jobs that ingest catalog source files and maintain the serving catalog."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.outcome import Outcome
from reelkin.operators.catalog import upsert_listings, merge_catalogs
from reelkin.operators.credits import validate_credits
from reelkin.operators.lines import DOCUMENT_COLUMNS, parse_document_lines
from reelkin.operators.profiling import profile_title_dedup
from reelkin.operators.relational import add_row_id, conform_schema
from reelkin.operators.skew import estimate_task_count
from reelkin.schemas import DOCUMENT_SCHEMA, FILMS, FULL_DOCUMENT_SCHEMA
from reelkin.sources.deliveries import (
    flatten_documents,
    nest_documents,
    read_credits,
    read_documents,
    read_listings,
)
from reelkin.sources.files import (
    write_json_array,
    read_jsonl,
    read_json_array,
    write_jsonl,
    write_text_column,
)
from reelkin.sources.scratch import materialize
from reelkin.sources.stored import StoredTable

DOCUMENTS_PER_FILE = 100_000


def merge_deliveries(
    spark: SparkSession,
    docs_dir: str,
    listings_dir: str,
    output_dir: str,
    infer_schema: bool = False,
) -> Outcome:
    """Build the serving catalog from JSON documents and CSV listings.

    Keeps one film with a poster for each title found in both sources. Writes the records to ``catalog`` and their
    titles to ``titles``, and reports duplicates per source.
    """
    docs = materialize(read_documents(spark, docs_dir))
    listings = materialize(read_listings(spark, listings_dir, infer_schema))
    profile = profile_title_dedup(listings, "listings").union(
        profile_title_dedup(docs, "documents")
    )
    merged_catalog = merge_catalogs(listings, docs)
    write_jsonl(merged_catalog, f"{output_dir}/catalog")
    stored_catalog = read_jsonl(spark, f"{output_dir}/catalog", merged_catalog.schema)
    write_text_column(stored_catalog, "title", f"{output_dir}/titles")
    return Outcome(
        stored_catalog,
        {
            "profile": [row.asDict() for row in profile.collect()],
            "rows": stored_catalog.count(),
        },
    )


def load_catalog(spark: SparkSession, delivery_dir: str, table_dir: str) -> Outcome:
    """Overwrite the serving table with records from JSON array files. Empty input truncates the table."""
    stored_catalog = StoredTable(spark, table_dir).replace(
        read_json_array(spark, delivery_dir, FILMS)
    )
    return Outcome(stored_catalog, {"rows": stored_catalog.count()})


def upsert_catalog(listings: DataFrame, table_dir: str, rejects_dir: str) -> Outcome:
    """Upsert each film's current listing into the stored catalog. Write listings with a null id to ``rejects_dir``."""
    spark = listings.sparkSession
    table = StoredTable(spark, table_dir, FILMS)
    StoredTable(spark, rejects_dir).replace(listings.where("id IS NULL"))
    return Outcome(table.replace(upsert_listings(table.read(), listings)))


def ingest_credits(
    spark: SparkSession, credits_dir: str, table_dir: str, infer_schema: bool = False
) -> Outcome:
    """Store one record per film from the credits CSV export, with the validation status of its embedded JSON."""
    return Outcome(
        StoredTable(spark, table_dir).replace(
            validate_credits(read_credits(spark, credits_dir, infer_schema))
        )
    )


def ingest_document_lines(lines: DataFrame, output_dir: str) -> Outcome:
    """Write lines that match the document schema to ``documents`` and invalid lines to ``quarantine``."""
    spark = lines.sparkSession
    parsed_lines = materialize(parse_document_lines(lines))
    valid_docs = nest_documents(
        parsed_lines.where("status = 'ok'").select(*DOCUMENT_COLUMNS)
    )
    invalid_lines = parsed_lines.where("status <> 'ok'").select(
        "line_id", "file_name", "line_text", "status"
    )
    StoredTable(spark, f"{output_dir}/documents").replace(
        conform_schema(valid_docs, DOCUMENT_SCHEMA)
    )
    StoredTable(spark, f"{output_dir}/quarantine").replace(invalid_lines)
    return Outcome(parsed_lines.select("line_id", "status", *DOCUMENT_COLUMNS))


def export_documents(
    docs: DataFrame, output_dir: str, n_files: int | None = None
) -> Outcome:
    """Export nested documents to files that each contain one JSON array.

    Readers load each file whole, so the default file count scales with the number of documents.
    """
    if n_files is None:
        n_files = max(
            estimate_task_count(docs), math.ceil(docs.count() / DOCUMENTS_PER_FILE)
        )
    write_json_array(nest_documents(docs), output_dir, n_files)
    return Outcome(
        flatten_documents(
            read_json_array(docs.sparkSession, output_dir, FULL_DOCUMENT_SCHEMA)
        )
    )


def index_titles(films: DataFrame, table_dir: str) -> Outcome:
    """Generate and store a surrogate key, ``movie_index``, for every catalog row."""
    indexed_films = add_row_id(films.select("id", "title"), "movie_index")
    return Outcome(StoredTable(films.sparkSession, table_dir).replace(indexed_films))
