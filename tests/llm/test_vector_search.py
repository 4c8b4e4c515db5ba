"""Test graph-based vector search against brute-force inner product search."""

import numpy as np
import pytest

from reelkin.llm import queries, vector_search
from reelkin.llm.vector_graph import (
    beam_search,
    build_graph,
    robust_prune,
    scale_by_max_abs,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import CONFLICTING_COLUMNS, read_corpus_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k=20):
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    neighbors = []
    for query_id in query_ids:
        query = vectors[query_id]
        scored = sorted(
            (-sum(query * v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query)
        )
        neighbors += [
            (query_id, rank, vec_id, -float(neg_score))
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbors


def share_found(approx, exact):
    return len(
        {(row[0], row[2]) for row in approx} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_robust_prune_keeps_diverse_edges_and_more_when_relaxed():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [10, 0], [0, 12]], np.float32)
    candidates = np.array([[4, 3, -1, 2, 1]])
    assert robust_prune(points, np.array([0]), candidates, 4, 1.0).tolist() == [
        [1, 4, -1, -1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, 1.2).tolist() == [
        [1, 4, 3, -1]
    ]


@pytest.mark.parametrize(
    "shape", ["tight clusters", "uneven lengths", "one orthant", "huge values"]
)
def test_single_graph_recall(shape):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(2000, 32))
    vectors = {
        "tight clusters": rng.normal(size=(8, 32))[rng.integers(8, size=2000)]
        + 0.05 * noise,
        "uneven lengths": noise * rng.lognormal(size=(2000, 1)),
        "one orthant": np.abs(noise) * rng.uniform(0.5, 2, size=(2000, 1)),
        "huge values": noise * 1e100,
    }[shape]
    edges, entry_points = build_graph(vectors, 32, 64, 1.2)
    approx = beam_search(
        scale_by_max_abs(vectors),
        edges,
        entry_points,
        scale_by_max_abs(vectors[:100], axis=1),
        96,
    )[:, :20]
    exact = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact_ids, approx_ids).mean()
                for exact_ids, approx_ids in zip(exact, approx, strict=True)
            ]
        )
        >= 0.9
    )
    assert len(entry_points) < 200


def test_search_across_shards_and_query_blocks_with_duplicate_vectors(
    table, monkeypatch
):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_ROWS", 16)
    matrix = np.random.default_rng(1).normal(size=(900, 16))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = vector_search.build_index(table(VECTOR_SCHEMA, rows), shard_rows=300)
    queries_df = table(VECTOR_SCHEMA, rows[::20])
    approx_df = vector_search.search(index, queries_df)
    exact_df = vector_search.exact_search(index, queries_df)
    assert index.rows.count() == 900
    assert_rows(exact_df, brute_force_knn(rows, range(0, 900, 20)))
    assert vector_search.compute_recall(approx_df, exact_df) == pytest.approx(
        share_found(collect_sorted_rows(approx_df), collect_sorted_rows(exact_df))
    )
    assert vector_search.compute_recall(approx_df, exact_df) >= 0.99


def test_search_handles_invalid_vectors_ties_duplicates_and_mixed_dimensions(table):
    valid_rows = [(0, [1, 0]), (5, [2, 1]), (3, [2, -1]), (4, [2, 1]), (6, [-1, 0])]
    valid_rows += [(7, [1, 1, 1]), (8, [0, 0, 2]), (9, [3])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, float("-inf")],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        *enumerate(invalid_vectors, 20),
        (None, [9, 9]),
    ]
    vectors_df = table(VECTOR_SCHEMA, rows).selectExpr("*", *CONFLICTING_COLUMNS)
    assert_rows(
        vector_search.search(vector_search.build_index(vectors_df), vectors_df),
        brute_force_knn(valid_rows, dict(valid_rows)),
    )


def test_empty_index_or_queries_return_no_rows(table):
    empty_df = table(VECTOR_SCHEMA, [])
    single_row_df = table(VECTOR_SCHEMA, [(1, [1.0])])
    assert vector_search.search(
        vector_search.build_index(empty_df), single_row_df
    ).isEmpty()
    assert vector_search.search(
        vector_search.build_index(single_row_df), empty_df
    ).isEmpty()


def test_recall_and_exact_scores_on_sample_embeddings(spark, large_dir):
    rows = read_corpus_rows(large_dir, "embeddings", "vec_id", "embedding")
    approx = collect_sorted_rows(queries.nearest_embeddings(spark, large_dir))
    vectors = dict(rows)
    exact = brute_force_knn(rows, [vec_id for vec_id in vectors if vec_id % 20 == 0])
    assert len(approx) == len(exact) and share_found(approx, exact) >= 0.97
    inner_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in approx
    ]
    assert [score for *_, score in approx] == pytest.approx(inner_products, rel=1e-12)
