"""Approximate maximum inner product search (MIPS) over sharded graph indexes.

Rows are hash-partitioned by id into fixed-size shards, so clusters and duplicate vectors cannot cause skew. One task
builds each shard's graph. Queries fan out to every shard in bounded blocks, and only the per-shard top k are merged.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from reelkin.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)
from reelkin.llm.vector_graph import beam_search, build_graph, scale_by_max_abs
from reelkin.operators.ranking import top_k
from reelkin.operators.skew import get_task_count
from reelkin.sources.scratch import materialize

NUM_NEIGHBORS = 20
SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 4096

_QUERY_BATCH_SIZE = 256
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Maps (first row of each node in a shard, node vectors, query vectors) to candidate nodes per query, padded with -1.
Shortlister = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``rows`` holds each vector with its ``shard`` and ``node``.

    Duplicate vectors within a shard share a node. The node's row with the smallest id also stores its ``neighbors``
    and whether it is a search entry point (``is_entry``).
    """

    rows: DataFrame
    shards: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``dimensions`` of rows with an id and a finite, null-free, non-zero vector."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id)", "embedding", "size(embedding) AS dimensions"
    )


def build_index(
    vectors: DataFrame,
    max_degree: int = 40,
    beam_width: int = 80,
    alpha: float = 1.2,
    shard_rows: int = SHARD_ROWS,
) -> GraphIndex:
    """Index the rows that pass :func:`filter_valid_vectors` and materialize the index to shared storage."""
    n_shards = vectors.count() // shard_rows + 1
    rows = filter_valid_vectors(vectors).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, first_idx, nodes = np.unique(
            _to_embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        edges, entry_points = build_graph(
            unique_vectors[order], max_degree, beam_width, alpha
        )
        nodes = np.argsort(order)[nodes]
        is_duplicate = ~np.isin(np.arange(len(shard)), first_idx)
        adjacency_lists = pa.ListArray.from_arrays(
            np.arange(len(edges) + 1) * max_degree, edges.ravel()
        )
        neighbors = adjacency_lists.take(pa.array(nodes, mask=is_duplicate))
        graph_columns = {
            "node": nodes,
            "neighbors": neighbors,
            "is_entry": np.isin(nodes, entry_points),
        }
        return pa.table(
            {name: shard[name] for name in shard.column_names} | graph_columns
        )

    schema = f"{rows.schema.toDDL()}, node long, neighbors array<int>, is_entry boolean"
    by_shard = rows.repartition(_tasks(rows, n_shards), "dimensions", "shard").groupBy(
        "dimensions", "shard"
    )
    return GraphIndex(materialize(by_shard.applyInArrow(index_shard, schema)), n_shards)


def search(
    index: GraphIndex, queries: DataFrame, k: int = NUM_NEIGHBORS, beam_width: int = 96
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    A query never matches its own id and is compared only with vectors of the same dimension. Ties go to the smaller
    id. Invalid vectors are ignored. Duplicate ids on either side are deduplicated, keeping the highest score. The
    result is empty if either side is empty.
    """

    def select_candidates(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        edges = pc.list_flatten(nodes["neighbors"]).to_numpy().reshape(len(nodes), -1)
        entry_points = np.flatnonzero(nodes["is_entry"])
        return beam_search(
            scale_by_max_abs(vectors),
            edges,
            entry_points,
            scale_by_max_abs(query_vectors, axis=1),
            max(beam_width, 2 * k),
        )[:, : 2 * k]

    return _search_shards(index, queries, k, select_candidates)


def exact_search(
    index: GraphIndex, queries: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Run the brute-force equivalent of :func:`search`. It scores every query-row pair, so use it to measure recall."""

    def select_candidates(
        _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        scores = query_vectors @ vectors.T
        cutoff = np.sort(scores, axis=1)[:, -min(2 * k, len(vectors)), None]
        return np.where(scores >= cutoff, np.arange(len(vectors)), -1)

    return _search_shards(index, queries, k, select_candidates)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbors in ``results``, or 1 if the ground truth is empty."""
    hits = ground_truth.select("query_id", "vec_id").join(
        results, ["query_id", "vec_id"], "left"
    )
    return hits.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def _search_shards(
    index: GraphIndex, queries: DataFrame, k: int, select_candidates: Shortlister
) -> DataFrame:
    n_blocks = queries.count() // QUERY_BLOCK_ROWS + 1
    group_keys = ("dimensions", "shard", "block")
    replicated_queries = filter_valid_vectors(queries).selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        f"explode(sequence(0L, {index.shards - 1})) AS shard",
    )
    replicated_index = index.rows.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _MATCHES_SCHEMA.empty_table()
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        nodes = shard.filter(shard["neighbors"].is_valid())
        node_members = np.unique(
            np.column_stack([shard["node"], shard["vec_id"]]), axis=0
        )
        vectors, results = _to_embedding_matrix(nodes), []
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = query_block.slice(start, _QUERY_BATCH_SIZE)
            results.append(
                _rerank_candidates(
                    batch,
                    select_candidates(nodes, vectors, _to_embedding_matrix(batch)),
                    vectors,
                    node_members,
                    k,
                )
            )
        return pa.concat_tables(results)

    n_partitions = _tasks(queries, index.shards * n_blocks)
    left, right = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (replicated_index, replicated_queries)
    )
    matches = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k(deduplicated, ["query_id"], "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _rerank_candidates(
    queries: pa.Table,
    candidates: np.ndarray,
    vectors: np.ndarray,
    node_members: np.ndarray,
    k: int,
) -> pa.Table:
    """Rescore candidate nodes in double precision, expand them to vector ids, and keep the top ``k`` per query."""
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    nodes = candidates[query_idx, candidate_idx]
    scores = np.zeros(len(nodes))
    for query_component, node_component in zip(
        _to_embedding_matrix(queries).T, vectors.T, strict=True
    ):
        scores += query_component[query_idx] * node_component[nodes]
    starts, sizes = find_runs(node_members[:, 0])
    capped_sizes = np.minimum(sizes[nodes], k + 1)
    vec_ids = node_members[concat_ranges(starts[nodes], capped_sizes), 1]
    pair_idx = sizes_to_segment_ids(capped_sizes)
    matches = pa.table(
        [queries["vec_id"].take(query_idx[pair_idx]), vec_ids, scores[pair_idx]],
        schema=_MATCHES_SCHEMA,
    )
    non_self_matches = matches.filter(pc.field("query_id") != pc.field("vec_id"))
    by_pair = non_self_matches.group_by(["query_id", "vec_id"], use_threads=False)
    deduplicated = by_pair.aggregate([("score", "max")]).rename_columns(
        _MATCHES_SCHEMA.names
    )
    deduplicated = deduplicated.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sizes = find_runs(deduplicated["query_id"].to_numpy())[1]
    return deduplicated.take(
        concat_ranges(sizes_to_offsets(sizes)[:-1], np.minimum(sizes, k))
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _tasks(df: DataFrame, n_groups: int) -> int:
    """Return an explicit task count. Groups are small but expensive to process, so avoid coalescing them by size."""
    return min(4 * n_groups, max(get_task_count(df.sparkSession), n_groups // 4))
