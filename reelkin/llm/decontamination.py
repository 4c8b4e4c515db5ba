"""Find short test items in long documents using MinHash containment search, partitioned by set size.

An item's containment in a document is the fraction of its shingles that appear in the document. Jaccard similarity is
a poor proxy because it decreases with document length. Instead, an item's MinHash signature (its k lowest shingle
hashes) is compared with all document hashes up to the same value. The matching fraction estimates containment
regardless of length.

Items are partitioned by set size in powers of two, and each partition is tuned to its size bounds:

- Its signature length exceeds the number of shingles its largest item is allowed to miss. A contained item therefore
  always has enough hits, so there are no false negatives.
- Its hash cutoff is the maximum value in its signatures. A document's signature for the partition consists of its
  hashes up to that cutoff. Documents too small to contain the partition's smallest item are skipped.

An equi-join on signature values generates candidates, which are then verified against the unhashed words.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from reelkin.llm.arrays import sizes_to_offsets, iter_slices
from reelkin.llm.documents import identity, text_or_empty, texts, drop_rejected
from reelkin.llm.shingles import (
    SHINGLE_WORDS,
    exact_shingles,
    shingle_hashes,
    shingle_sets,
)
from reelkin.operators.skew import join_spread, join_tiled
from reelkin.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.8

# Signature values beyond the required minimum. Candidates need this many extra hits, which makes chance matches rare.
_EXTRA_SIGNATURE_VALUES = 4
# A Bloom filter drops document hashes that appear in no item signature. It is broadcast and capped at 32 MB.
_FILTER_BITS_PER_VALUE = 4096
_MAX_FILTER_BITS = 1 << 28
_ITEMS_PER_ROW = 4096
_IDENTITY_SCHEMA = "identity struct<doc_id: long, text_hash: long>"


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each pair of document ``identity`` and ``item_id`` whose exact ``containment`` is at least ``threshold``.

    The full text is searched. Texts that are null or have no words never match, on either side. An item with fewer
    than ``width`` words is too short to indicate contamination of a longer text, so it only matches a document with
    the same words. Duplicate rows count once, ids may be null, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    items = items.select(col("item_id").cast("long"), text_or_empty()).distinct()
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    doc_texts = texts(docs, identity()).drop("doc_id")
    item_signatures = materialize(_build_item_signatures(items, exact_threshold, width))
    doc_signatures = materialize(
        _build_document_signatures(
            doc_texts, item_signatures, exact_threshold, width
        ).distinct()
    )
    hit_counts = (
        join_tiled(doc_signatures, item_signatures, ["partition", "value"])
        .groupBy("identity", "item", "hits_needed")
        .count()
    )
    candidates = materialize(
        hit_counts.where("count >= hits_needed").select("identity", "item")
    )
    return materialize(_verify(candidates, doc_texts, items, exact_threshold, width))


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` and highest-containment ``item_id``.

    Ties go to the smaller item id. ``item_id`` and ``containment`` are null for uncontaminated documents.
    """
    matches_by_doc = find_contained_items(docs, items, **options).groupBy("identity")
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"),
        expr("min(struct(-containment, item_id)).item_id AS item_id"),
        F.max("containment").alias("containment"),
    )
    return join_spread(
        docs.select(identity()), match_stats, ["identity"], "left"
    ).selectExpr(
        "identity.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the documents matched by :func:`find_contained_items`, preserving all columns."""
    return drop_rejected(docs, find_contained_items(docs, items, **options))


def signature_length(partition: int, threshold: Fraction) -> int:
    """Return the signature length for sets whose size has a bit length of ``partition``."""
    return (
        _max_missing_shingles((1 << partition) - 1, threshold)
        + 1
        + _EXTRA_SIGNATURE_VALUES
    )


def _max_missing_shingles(size: int, threshold: Fraction) -> int:
    return size - ceil(threshold * size)


def _build_item_signatures(
    items: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, "text")
        ):
            partitions, hits_needed, signatures = [], [], []
            for hashes in shingle_sets(chunk, width):
                partitions.append(len(hashes).bit_length())
                signatures.append(
                    _to_ordered_int64(
                        hashes[: signature_length(partitions[-1], threshold)]
                    )
                )
                hits_needed.append(
                    len(signatures[-1]) - _max_missing_shingles(len(hashes), threshold)
                )
            yield pa.record_batch(
                {
                    "item": chunk["item"],
                    "partition": partitions,
                    "hits_needed": hits_needed,
                    "signature": signatures,
                }
            )

    item_signatures = items.mapInArrow(
        compute_signatures,
        "item long, partition long, hits_needed long, signature array<long>",
    )
    return item_signatures.select(
        "item", "partition", "hits_needed", explode("signature").alias("value")
    )


def _build_document_signatures(
    doc_texts: DataFrame, item_signatures: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``identity``, ``partition`` and ``value`` rows, filtering out most values absent from item signatures."""
    partition_stats = [
        tuple(row)
        for row in item_signatures.groupBy("partition")
        .agg(F.max("value"), count("*"))
        .collect()
    ]
    target_bits = (
        max(sum(n_values for _, _, n_values in partition_stats), 1)
        * _FILTER_BITS_PER_VALUE
    )
    n_bits = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
    bloom_filter = doc_texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_signatures, n_bits)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, "text")
        ):
            hashes, counts = shingle_hashes(chunk["text"], width)
            values = _to_ordered_int64(hashes)
            hit_indices = np.flatnonzero(
                bloom_filter.value[(values & n_bits - 1) >> 6] >> (values & 63) & 1
            )
            values = values[hit_indices]
            row_indices = (
                np.searchsorted(sizes_to_offsets(counts), hit_indices, "right") - 1
            )
            for partition, max_hash, _ in partition_stats:
                mask = (values <= max_hash) & (
                    counts[row_indices] >= ceil(threshold * (1 << partition - 1))
                )
                if mask.any():
                    columns = [
                        chunk["identity"].take(row_indices[mask]),
                        np.full(mask.sum(), partition),
                        values[mask],
                    ]
                    yield pa.record_batch(columns, ["identity", "partition", "value"])

    return doc_texts.mapInArrow(
        compute_signatures, f"{_IDENTITY_SCHEMA}, partition long, value long"
    )


def _build_bloom_filter(signatures: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting the bit indexed by each signature value's low-order bits."""
    grouped = signatures.groupBy(expr(f"shiftright(value & {n_bits - 1}, 6) AS word"))
    nonzero_words = grouped.agg(
        expr("bit_or(shiftleft(1L, int(value & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _to_ordered_int64(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned hashes to int64, dropping the lowest bit to preserve sort order."""
    return (hashes >> 1).view(np.int64)


def _verify(
    candidates: DataFrame,
    doc_texts: DataFrame,
    items: DataFrame,
    threshold: Fraction,
    width: int,
) -> DataFrame:
    """Return the candidate pairs whose exact containment is at least ``threshold``.

    Candidate items are grouped into bounded lists per document to avoid copying the document text for every item.
    """
    n_buckets = items.count() // _ITEMS_PER_ROW + 1
    candidate_docs = join_spread(
        doc_texts, candidates.select("identity").distinct(), ["identity"], "semi"
    )
    candidate_items = (
        join_spread(candidates, items, ["item"])
        .groupBy("identity", pmod(F.hash("item"), lit(n_buckets)))
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )

    def filter_by_containment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, "text")
        ):
            matches = []
            for row in chunk.to_pylist():
                doc_shingles = exact_shingles(row["text"], width)
                for item in row["items"]:
                    item_shingles = exact_shingles(item["text"], width)
                    if (
                        containment := Fraction(
                            len(item_shingles & doc_shingles), len(item_shingles)
                        )
                    ) >= threshold:
                        matches.append(
                            item
                            | {
                                "identity": row["identity"],
                                "containment": float(containment),
                            }
                        )
            fields = [
                chunk.field("identity"),
                ("item_id", pa.int64()),
                ("containment", pa.float64()),
            ]
            yield pa.RecordBatch.from_pylist(matches, pa.schema(fields))

    docs_with_items = candidate_docs.dropDuplicates(["identity"]).join(
        candidate_items.select("identity", "items").hint("merge"), "identity"
    )
    return docs_with_items.mapInArrow(
        filter_by_containment, f"{_IDENTITY_SCHEMA}, item_id long, containment double"
    )
