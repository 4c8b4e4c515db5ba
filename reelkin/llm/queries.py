"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

Long outputs are reported as SHA-256 digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2, size

from reelkin.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    pii,
    quality,
    repeats,
    token_counts,
    vector_search,
)
from reelkin.llm.pii_candidates import BASE_KINDS
from reelkin.llm.pii_examples import generate_labelled_examples
from reelkin.llm.tables import read_corpus_table
from reelkin.llm.vocabulary import get_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
QUERY_ID_STEP = 20

# DuckDB SQL for the distinct word shingles of each row of a table.
_SHINGLES_SQL = r"""
SELECT DISTINCT {key}, array_to_string(words[start:start + 4], ' ') AS shingle
FROM (SELECT {key}, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x20\x09-\x0D]+') AS words FROM {table}),
     unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts(start)
WHERE len(words) > 0"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.classify_quality(
        docs, quality.select_trusted_documents(docs, labels)
    ).drop("identity")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbors by inner product for every 20th id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.where(col("vec_id") % QUERY_ID_STEP == 0),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.fit_classifier(generate_labelled_examples(docs))
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.probability IS NULL)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prefix_counts = token_counts.compute_prefix_counts(
        docs, get_tokenizer_path(TOKENIZER_FILE)
    )
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, get_tokenizer_path(RANKS_FILE), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        expr(
            "sha2(replace(substring_index(substring(to_json(ids), 2), ']', 1), ',', ' '), 256) AS ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and which has the highest containment."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, items)


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS ({_SHINGLES_SQL.format(key="doc_id", table="documents")}),
items AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS size
  FROM ({_SHINGLES_SQL.format(key="item_id", table="benchmark")})),
found AS (
  SELECT doc_id, item_id, count(*) / size AS share FROM docs JOIN items USING (shingle)
  GROUP BY doc_id, item_id, size HAVING 100 * count(*) >= 80 * size)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id, max(share) AS containment
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extraction.extract_page_texts(
        pages, extraction.fit_weights(extraction.label_by_markup(pages))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, and the minimum id and the size of its near-duplicate component."""
    groups = jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ({_SHINGLES_SQL.format(key="doc_id", table="documents")})),
links AS (
  SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _format_spans(spans_col: str) -> Column:
    return expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
