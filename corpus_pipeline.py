"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes the full
output of the previous stage. All stages except the last preserve the columns of ``docs``. Every stage returns an
empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from reelkin.llm import bpe, decontamination, jaccard, pii, quality
from reelkin.llm.blocks import materialize_and_clean_up
from reelkin.llm.pii_examples import generate_labelled_examples
from reelkin.llm.queries import RANKS_FILE
from reelkin.llm.tables import read_corpus_table
from reelkin.llm.vocabulary import get_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text and those rejected by a quality model trained on trusted documents."""
    return quality.drop_low_quality(
        docs,
        quality.select_trusted_documents(
            docs, read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with the smallest id per group."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped, and null text stays null."""
    return pii.redact_documents(
        docs, pii.fit_classifier(generate_labelled_examples(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and decoded-text hash. Null text is treated as empty."""
    return bpe.encode(docs, get_tokenizer_path(RANKS_FILE), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
