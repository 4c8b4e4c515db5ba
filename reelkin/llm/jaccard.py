"""Exact Jaccard self-join of word shingle sets using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are counted across the corpus, and each set is sorted by ascending frequency. Two similar sets must share a
shingle within short prefixes of that order, so candidates come from an equi-join on prefix shingles. That join also
applies the length and positional filters. Each remaining pair is then verified once, using the suffix filter and an
exact intersection.

Two optimizations keep the join small without losing matches. Documents with identical sets form an equivalence class
that is joined as a single node. Shingles that occur only once cannot match, so only their count is kept, and documents
whose prefix contains only such shingles are pruned. Shingles are compared by 56 bits of their hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    iter_slices,
    flatten_text_bytes,
)
from reelkin.llm.blocks import (
    BlockHashCounter,
    aggregate_hash_counts,
    get_block_id,
    materialize_and_clean_up,
    write_blocks,
)
from reelkin.llm.documents import (
    identity,
    texts,
    pack_rows_with_identity,
    drop_rejected,
)
from reelkin.llm.shingles import SHINGLE_WORDS, shingle_sets
from reelkin.operators.graph import connected_components
from reelkin.operators.ranking import top_k
from reelkin.operators.skew import join_spread, join_tiled
from reelkin.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8

_PIVOTS_PER_NODE = 2
_SHINGLES_PER_STRIDE = 128
_SUFFIX_PARTS = 8
_JOIN_SIDE_COLUMNS = ("node", "size", "place", "previous")


@dataclass(frozen=True)
class SimilarityJoin:
    """A corpus indexed for the similarity self-join.

    ``documents`` has one row per input row, with its ``identity``, ``doc_id``, ``n_shingles`` and the ``node`` of its
    equivalence class, which is null if the document cannot match any other. ``sets`` and ``postings`` hold each node's
    shingle set and prefix postings.
    """

    documents: DataFrame
    sets: DataFrame
    postings: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return ``node``, ``other_node`` and ``similarity`` once for each pair of classes at or above the threshold.

        A group of n near-duplicates has up to n(n-1)/2 links. Use :meth:`components` if only the groups are needed.
        """
        return self._verify(
            self._candidates(self.postings, self.postings, expr("node < other_node"))
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``identity``, ``doc_id`` and ``n_links``, the number of other rows meeting the threshold.

        Duplicates are counted from their class size without generating pairs. Texts with no words have no links.
        """
        members = materialize(
            self.documents.where("node IS NOT NULL").select(
                "identity", "doc_id", "node"
            )
        )
        class_sizes = materialize(
            members.groupBy("node").agg(count("*").alias("copies"))
        )
        directed_edges = materialize(self.links()).selectExpr(
            "stack(2, node, other_node, other_node, node) AS (own, node)"
        )
        neighbor_sizes = join_spread(directed_edges, class_sizes, ["node"]).selectExpr(
            "own AS node", "copies"
        )
        totals = (
            neighbor_sizes.union(class_sizes.selectExpr("node", "copies - 1"))
            .groupBy("node")
            .agg(F.sum("copies"))
        )
        doc_link_counts = join_spread(
            members, totals.toDF("node", "n_links"), ["node"]
        ).select("identity", "doc_id", "n_links")
        return doc_link_counts.union(
            self.documents.where("node IS NULL").selectExpr("identity", "doc_id", "0L")
        )

    def components(self) -> DataFrame:
        """Return the connected component ``root`` of each linked ``node``.

        Each node is first compared with a few pivots, which connects most of a near-duplicate group at linear cost.
        All candidate pairs that are not yet connected are then verified, so the components are exact.
        """
        pivot_pairs = materialize(self._pivot_pairs())
        roots = _find_component_roots(self._verify(pivot_pairs))
        postings_with_roots = join_spread(self.postings, roots, ["node"], "left")
        postings_with_roots = materialize(
            postings_with_roots.withColumn("root", coalesce("root", "node"))
        )
        # Every cross-component pair has at least one node outside the component with the most postings for the shingle.
        majority_roots = (
            postings_with_roots.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                expr("max(struct(count, root)).root AS majority"),
                count("*").alias("roots"),
            )
            .where("roots > 1")
        )
        cross_component_postings = materialize(
            join_spread(postings_with_roots, majority_roots.drop("roots"), ["shingle"])
        )
        is_cross_component = expr("other_root = majority OR root < other_root")
        candidates = self._candidates(
            cross_component_postings.where("root <> majority"),
            cross_component_postings,
            is_cross_component,
        )
        new_links = materialize(
            self._verify(candidates.join(pivot_pairs, ["node", "other_node"], "anti"))
        )
        return (
            roots
            if new_links.isEmpty()
            else _find_component_roots(
                new_links.select("node", "other_node").union(roots)
            )
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each node with its most frequent pivots. A shingle's pivot is the node in whose set it sorts earliest.

        Pivots are only an optimization, so sampling a few dozen shingles per node is enough. Sets of similar size
        sample the same shingles.
        """
        sampled_postings = self.postings.where(
            f"shingle % shiftleft(1L, int(log2(size DIV {_SHINGLES_PER_STRIDE} + 1))) = 0"
        )
        pivots = sampled_postings.groupBy("shingle").agg(
            expr("min(struct(place, -size, node)).node AS other_node")
        )
        pairs = join_spread(
            sampled_postings.select("shingle", "node"), pivots, ["shingle"]
        ).where("node <> other_node")
        top_pairs = top_k(
            pairs.groupBy("node", "other_node").count(),
            ["node"],
            "count DESC, other_node",
            _PIVOTS_PER_NODE,
        )
        return _deduplicate_pairs(top_pairs)

    def _candidates(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the pairs that pass the length and positional filters at their first common shingle.

        The result may include a few additional pairs.
        """
        renamed_right = right.withColumnsRenamed(
            {name: f"other_{name}" for name in right.columns if name != "shingle"}
        )
        may_be_first_match = expr("previous IS NULL OR NOT previous <=> other_previous")
        joined = join_tiled(left, renamed_right, ["shingle"])
        return _deduplicate_pairs(
            joined.where(condition & may_be_first_match & self._may_match())
        )

    def _may_match(self) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        length_filter = f"{denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
        positional_filter = f"{numerator + denominator} * least(size - place, other_size - other_place) >= {numerator} * (size + other_size)"
        return expr(f"{length_filter} AND {positional_filter}")

    def _verify(self, pairs: DataFrame) -> DataFrame:
        threshold = self.threshold
        pairs = materialize(pairs)
        other_sets = self.sets.toDF("other_node", "other_size", "other_shared")
        other_sets = join_spread(
            other_sets, pairs.select("other_node").distinct(), ["other_node"], "semi"
        )
        pairs_with_sets = join_spread(
            join_tiled(self.sets, pairs, ["node"]), other_sets, ["other_node"]
        )

        def compute_similarities(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in iter_slices(batch, "shared")
            ):
                columns = (
                    chunk[name].to_pylist()
                    for name in ("shared", "other_shared", "size", "other_size")
                )
                scores = [
                    similarity(
                        np.frombuffer(left, np.uint64),
                        np.frombuffer(right, np.uint64),
                        left_size + right_size,
                        threshold,
                    )
                    for left, right, left_size, right_size in zip(*columns, strict=True)
                ]
                yield chunk.select(["node", "other_node"]).append_column(
                    "similarity", pa.array(scores, "f8")
                ).drop_null()

        return pairs_with_sets.mapInArrow(
            compute_similarities, "node long, other_node long, similarity double"
        )


def prepare_join(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_WORDS
) -> SimilarityJoin:
    """Count shingles over the full text of all documents, then build the equivalence classes and prefix postings."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    profiles = materialize_and_clean_up(
        docs.sparkSession, lambda: _build_shingle_profiles(docs, exact_threshold, width)
    )
    matchable = profiles.where("fingerprint IS NOT NULL")
    classes = materialize(
        matchable.groupBy("fingerprint").agg(F.min("row").alias("node"))
    )
    members = join_spread(matchable.drop("shared"), classes, ["fingerprint"])
    documents = members.unionByName(
        profiles.where("fingerprint IS NULL").drop("shared"), allowMissingColumns=True
    )
    sets = matchable.selectExpr("row AS node", "n_shingles AS size", "shared")
    sets = join_spread(sets, classes.select("node"), ["node"], "semi")
    postings = materialize_and_clean_up(
        docs.sparkSession, lambda: _build_shared_postings(sets, exact_threshold)
    )
    return SimilarityJoin(
        documents.drop("fingerprint"), sets, postings, exact_threshold
    )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``identity``, ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``. Documents
    are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive). ``component_id``
    is the smallest id in the component, and ``is_first`` flags the document with that id.

    Texts that are null or have no words are never linked. Identical rows are treated like any other duplicates and
    share the same ``is_first`` value. Rows with the same id but different text are separate documents. Null ids sort
    last. Empty input returns an empty result.
    """

    def assign_groups() -> DataFrame:
        similarity_join = prepare_join(docs, threshold, width)
        members = join_spread(
            similarity_join.documents.where("node IS NOT NULL"),
            similarity_join.components(),
            ["node"],
            "left",
        )
        members = materialize(members.withColumn("root", coalesce("root", "node")))
        groups = members.groupBy("root").agg(
            expr("min(struct(doc_id IS NULL, identity)).identity AS first"),
            count("*").alias("component_size"),
        )
        doc_cols = ("identity", "doc_id", "n_shingles")
        assignments = join_spread(members, groups, ["root"]).selectExpr(
            *doc_cols,
            "first.doc_id AS component_id",
            "component_size",
            "identity <=> first AS is_first",
        )
        return assignments.union(
            similarity_join.documents.where("node IS NULL").selectExpr(
                *doc_cols, "doc_id", "1L", "true"
            )
        )

    return materialize_and_clean_up(docs.sparkSession, assign_groups)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, threshold, width).where(
        "component_size > 1"
    )
    duplicate_keys = materialize(
        duplicates.where("is_first")
        .groupBy("identity")
        .count()
        .where("count > 1")
        .select("identity")
    )
    unique_docs = drop_rejected(
        docs, duplicates.where("NOT is_first").select("identity").union(duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated_rows = join_spread(
        pack_rows_with_identity(docs), duplicate_keys, ["identity"], "semi"
    ).dropDuplicates(["identity"])
    return unique_docs.union(deduplicated_rows.select("row.*"))


def similarity(
    left: np.ndarray, right: np.ndarray, total_size: int, threshold: Fraction
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below ``threshold``.

    ``left`` and ``right`` hold each set's sorted shared shingles, and ``total_size`` is the sum of the full set sizes.
    The suffix filter splits both arrays at the same few shingles and bounds each part's overlap by its shorter side.
    """
    min_overlap = -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    left_splits = np.arange(_SUFFIX_PARTS + 1) * len(left) // _SUFFIX_PARTS
    right_splits = np.append(right.searchsorted(left[left_splits[:-1]]), len(right))
    if (
        np.minimum(
            left_splits[1:] - left_splits[:-1], right_splits[1:] - right_splits[:-1]
        ).sum()
        < min_overlap
    ):
        return None
    overlap = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix length: one plus the maximum number of its shingles that a similar set can lack."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _build_shingle_profiles(
    docs: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each row's set size and, if it can match another row, its ``fingerprint`` and ``shared`` shingles.

    The top byte of a shared shingle increases with its corpus frequency, so an ascending sort puts the rarest first.
    """
    blocks = write_blocks(texts(docs, identity()))
    shards = blocks.shards

    def build_count_requests(block: pa.Table) -> pa.Table:
        return BlockHashCounter(
            np.concatenate(shingle_sets(block, width)), shards
        ).requests(get_block_id(block))

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        sets = shingle_sets(block, width)
        hashes = np.concatenate(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        counts = BlockHashCounter(hashes, shards).totals(responses)
        row_indices = sizes_to_segment_ids(sizes)
        n_shared = np.bincount(row_indices[counts > 1], minlength=len(sets))
        n_shared[sizes - n_shared >= _prefix_sizes(sizes, threshold)] = 0
        mask = (counts > 1) & (n_shared > 0)[row_indices]
        shared_shingles = (np.log2(counts[mask]) * 7).astype(np.uint64) << 56 | hashes[
            mask
        ] >> 8
        offsets = sizes_to_offsets(n_shared)
        fingerprints = [None] * len(sets)
        for row in np.flatnonzero(n_shared):
            shared_shingles[offsets[row] : offsets[row + 1]].sort()
            fingerprints[row] = xxhash.xxh3_128_digest(sets[row])
        profile_cols = {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": to_binary_array(shared_shingles, offsets),
        }
        return pa.table(
            {name: block[name] for name in ("row", "identity", "doc_id")} | profile_cols
        )

    passthrough_schema = (
        "row long, identity struct<doc_id: long, text_hash: long>, doc_id long"
    )
    schema = f"{passthrough_schema}, n_shingles long, fingerprint binary, shared binary"
    return blocks.receive(
        aggregate_hash_counts(blocks.send(build_count_requests)), build_profiles, schema
    )


def _build_shared_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the shingles that appear in the prefixes of multiple nodes.

    Each posting includes the ``shingle``, its position in the set (``place``) and the ``previous`` shingle.
    """

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, "shared")
        ):
            data, byte_offsets = flatten_text_bytes(chunk["shared"])
            shingles = data.view(np.int64)
            sizes = chunk["size"].to_numpy()
            n_unshared = sizes - np.diff(byte_offsets) // 8
            counts = _prefix_sizes(sizes, threshold) - n_unshared
            row_indices = sizes_to_segment_ids(counts)
            positions = concat_ranges(0, counts)
            flat_indices = byte_offsets[row_indices] // 8 + positions
            posting_cols = [
                chunk["node"].take(row_indices),
                sizes[row_indices],
                n_unshared[row_indices] + positions,
            ]
            previous = pa.array(shingles[flat_indices - 1], mask=positions == 0)
            yield pa.record_batch(
                [shingles[flat_indices], *posting_cols, previous],
                ["shingle", *_JOIN_SIDE_COLUMNS],
            )

    postings = materialize(
        sets.mapInArrow(
            explode_prefixes,
            ", ".join(f"{name} long" for name in ("shingle", *_JOIN_SIDE_COLUMNS)),
        )
    )
    shared_shingles = (
        postings.groupBy("shingle").count().where("count > 1").select("shingle")
    )
    return join_spread(postings, shared_shingles, ["shingle"], "semi")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(node, other_node) AS node", "greatest(node, other_node) AS other_node"
    ).distinct()


def _find_component_roots(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("node AS title_i", "other_node AS title_j").where(
        "title_i <> title_j"
    )
    return materialize(connected_components(edges).toDF("node", "root"))
