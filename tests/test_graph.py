"""Test graph queries against dense matrix references and graphs with known results."""

import random
from collections import Counter

import numpy as np
import pytest

from reelkin.operators import graph
from reelkin.operators.communities import find_communities
from reelkin.plans import graph as queries
from reelkin.plans.inputs import DEFAULT_SEEDS, load_stored_pairs
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import STRESS_CONF

PAIR_SCHEMA = "title_i string, title_j string, score double"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, configure):
    configure(STRESS_CONF if request.param == "awkward_dir" else {})
    return request.getfixturevalue(request.param)


def build_weight_matrix(pairs_df):
    edges = [
        (a, b, score)
        for a, b, score, *_ in collect_sorted_rows(pairs_df)
        if a != b and score > 0
    ]
    index = {
        title: n
        for n, title in enumerate({title for edge in edges for title in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for a, b, score in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = max(
            score, weights[index[a], index[b]]
        )
    return list(index), weights


def test_centrality_matches_closed_form_pagerank(spark, data_dir):
    titles, weights = build_weight_matrix(load_stored_pairs(spark, data_dir))
    n = len(titles)
    pagerank = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(0), np.full(n, 0.15 / n)
    )
    assert_rows(
        queries.title_centrality(spark, data_dir),
        zip(titles, (weights > 0).sum(0).tolist(), pagerank.tolist(), strict=True),
    )


def test_affinity_matches_random_walk_distribution_after_ten_steps(spark, data_dir):
    titles, weights = build_weight_matrix(load_stored_pairs(spark, data_dir))
    is_seed = [title in DEFAULT_SEEDS for title in titles]
    probs = restart_probs = np.array(is_seed) / sum(is_seed)
    for _ in range(10):
        probs = 0.15 * restart_probs + 0.85 * (weights / weights.sum(0)) @ probs
    result_df = queries.random_walk_affinity(
        spark, data_dir, [*DEFAULT_SEEDS, *DEFAULT_SEEDS, "unknown"]
    )
    assert_rows(
        result_df,
        [
            row
            for row in zip(titles, is_seed, probs.tolist(), strict=True)
            if row[-1] > 0
        ],
    )


def test_long_chain_is_one_connected_component(table):
    chain = [(f"{n:04}", f"{n + 1:04}", 5) for n in range(1500)] + [
        ("0007", "apart", 4),
        ("self", "self", 9),
    ]
    expected = [(f"{n:04}", "0000", 1501) for n in range(1501)] + [
        ("apart", "apart", 1),
        ("self", "self", 1),
    ]
    assert_rows(graph.find_title_components(table(PAIR_SCHEMA, chain)), expected)


def test_graphs_with_at_most_one_edge(table):
    isolated_df = table(PAIR_SCHEMA, [("a", "b", 0), ("c", "c", 7)])
    assert_rows(graph.centrality(isolated_df), [])
    assert_rows(
        graph.centrality(table(PAIR_SCHEMA, [("a", "b", 2)])),
        [("a", 1, 0.5), ("b", 1, 0.5)],
    )
    assert_rows(graph.compute_walk_affinity(isolated_df, ["a"]), [])
    assert_rows(graph.compute_hop_distances(isolated_df, "c"), [("c", 0, None)])
    assert_rows(graph.compute_hop_distances(isolated_df, "unknown"), [])
    assert_rows(find_communities(isolated_df), [(title, title, 1) for title in "abc"])


def test_detects_planted_communities_despite_hub(table):
    rng = random.Random(0)
    titles = [f"{group}{n}" for group in "abcd" for n in range(15)]
    edges = [
        (a, b, 3 if a[0] == b[0] else 1)
        for a in titles
        for b in titles
        if a < b and rng.random() < (0.7 if a[0] == b[0] else 0.04)
    ]
    rows = collect_sorted_rows(
        find_communities(
            table(PAIR_SCHEMA, edges + [("hub", title, 2) for title in titles])
        )
    )
    group_assignments = {
        (title[0], community) for title, community, _ in rows if title != "hub"
    }
    assert (
        len(group_assignments)
        == len({community for _, community in group_assignments})
        == 4
    )


def test_sample_graph_communities_have_high_modularity(spark, medium_dir):
    titles, weights = build_weight_matrix(load_stored_pairs(spark, medium_dir))
    rows = collect_sorted_rows(queries.similarity_communities(spark, medium_dir))
    label_by_title = {title: label for title, label, _ in rows}
    sizes = Counter(label for _, label, _ in rows)
    assert len(label_by_title) == len(rows) and all(
        size == sizes[label] and label_by_title[label] == label
        for _, label, size in rows
    )
    labels = np.array([label_by_title[title] for title in titles])
    norm_weights = weights / weights.sum()
    assert (norm_weights - np.outer(norm_weights.sum(0), norm_weights.sum(0)))[
        labels[:, None] == labels
    ].sum() > 0.37


def test_hop_distances_plan_has_single_scan_for_long_chain(table, capsys):
    result_df = graph.compute_hop_distances(
        table(PAIR_SCHEMA, [(f"t{n}", f"t{n + 1}", 5) for n in range(100)]), "t0"
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Scan") == 1
    assert_rows(
        result_df, [(f"t{n}", n, f"t{n - 1}" if n else None) for n in range(101)]
    )
