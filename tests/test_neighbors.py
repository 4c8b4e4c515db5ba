"""Compare top-k neighbors, threshold joins and histograms with brute-force results under each execution plan."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from reelkin import settings
from reelkin.operators import neighbors, profiles
from reelkin.operators.content import build_serving_pairs
from reelkin.operators.plots import find_plot_neighbors
from reelkin.operators.profiles import recommend_by_profile
from reelkin.operators.recommend import recommend_for_basket
from reelkin.operators.score_counts import (
    count_pairs_by_threshold,
    compute_score_histogram,
)
from reelkin.operators.signatures import (
    enumerate_buckets,
    build_count_vectors,
    grow_bucket_prefixes,
)
from reelkin.operators.skew import fan_out, get_task_count
from reelkin.plans import neighbors as queries
from reelkin.sources.tables import read_table
from tests.brute_force import (
    BAG_SCHEMA,
    compute_expected_neighbors,
    compute_expected_profile_neighbors,
    generate_random_bags,
    score_all_pairs,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.conftest import STRESS_CONF

BASKET_SCHEMA = "basket_id bigint, seeds array<string>"
PLAN_CONFS = {
    "all tokens rare": {},
    "few representatives": {settings.BLOCK_SIZE.key: 25},
    "buckets": STRESS_CONF,
}


@pytest.fixture(params=PLAN_CONFS)
def any_plan(request, configure):
    configure(PLAN_CONFS[request.param])


@pytest.mark.parametrize(("seed", "k"), [(0, 1), (1, 4)])
def test_all_neighbors_match_brute_force(table, any_plan, seed, k):
    bags = generate_random_bags(seed)
    assert_rows(
        neighbors.find_all_neighbors(table(BAG_SCHEMA, bags), k),
        compute_expected_neighbors(bags, bags, k),
    )


def test_query_neighbors_match_brute_force(table, any_plan):
    query_bags = generate_random_bags(2, 60)
    bags = generate_random_bags(3)
    assert_rows(
        neighbors.find_query_neighbors(
            table(BAG_SCHEMA, query_bags), table(BAG_SCHEMA, bags), 3
        ),
        compute_expected_neighbors(query_bags, bags, 3),
    )


@pytest.mark.parametrize(
    "bags",
    [
        [],
        [(1, "A", ["x"])],
        [(1, "A", ["x"]), (2, "A", ["x"])],
        [(1, "A", []), (2, "B", [])],
    ],
)
def test_neighbors_and_histogram_handle_tiny_catalogs(table, bags):
    assert_rows(
        neighbors.find_all_neighbors(table(BAG_SCHEMA, bags)),
        compute_expected_neighbors(bags, bags, 20),
    )
    assert_rows(
        compute_score_histogram(table(BAG_SCHEMA, bags)),
        Counter(pair[-1] for pair in score_all_pairs(bags)).items(),
    )


def test_profile_recommendations_handle_any_token_count(table, any_plan, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_QUERY_TOKENS", 9)
    bags = generate_random_bags(4)
    titles = [title for _, title, _ in bags if title is not None]
    baskets = [(n, sorted(set(titles[n : n + 1 + n % 3]))) for n in range(60)] + [
        (60, ["unknown"])
    ]
    assert_rows(
        recommend_by_profile(table(BASKET_SCHEMA, baskets), table(BAG_SCHEMA, bags), 3),
        compute_expected_profile_neighbors(baskets, bags, 3),
    )


def test_hot_seed_tokens_are_pruned_without_changing_results(
    table, configure, monkeypatch
):
    configure({settings.ROWS_PER_TASK.key: 200})
    rng, row_counts = random.Random(0), []
    genres = [f"genre{n}" for n in range(8) for _ in range(16 - 2 * n)]
    bags = [
        (n, f"t{n}" if n % 3 else "hot", [*rng.choices(genres, k=2), f"actor{n // 4}"])
        for n in range(900)
    ]
    baskets = [(n, ["hot", f"t{n}"]) for n in range(1, 120, 3)]

    def search_spy(queries, *args):
        row_counts.append(queries.count())
        return neighbors.search_neighbors(queries, *args)

    monkeypatch.setattr(profiles, "search_neighbors", search_spy)
    assert_rows(
        recommend_by_profile(table(BASKET_SCHEMA, baskets), table(BAG_SCHEMA, bags), 3),
        compute_expected_profile_neighbors(baskets, bags, 3),
    )
    assert (
        row_counts[0]
        < len(baskets)
        * len(
            {token for _, title, tokens in bags if title == "hot" for token in tokens}
        )
        / 2
    )


def test_candidate_ranking_parallelism_scales_with_data_size(
    table, configure, monkeypatch
):
    configure(
        {
            settings.BLOCK_SIZE.key: 3,
            settings.ROWS_PER_TASK.key: 200,
            "spark.reelkin.taskBytes": 1 << 16,
        }
    )
    bags = generate_random_bags(4)
    partition_counts = []
    titles = [title for _, title, _ in bags if title is not None]
    baskets = [(n, sorted(set(random.Random(n).sample(titles, 3)))) for n in range(240)]

    def fan_out_spy(df, *keys, **kwargs):
        repartitioned = fan_out(df, *keys, **kwargs)
        if "leaders" in df.columns:
            partition_counts.append(repartitioned.rdd.getNumPartitions())
        return repartitioned

    monkeypatch.setattr("reelkin.operators.buckets.fan_out", fan_out_spy)
    result = recommend_by_profile(
        table(BASKET_SCHEMA, baskets), table(BAG_SCHEMA, bags), 3
    )
    assert_rows(result, compute_expected_profile_neighbors(baskets, bags, 3))
    assert partition_counts[0] > 2 * get_task_count(result.sparkSession)


def generate_large_bags():
    """Generate 20-token bags, each with about a million subsets, plus a few short bags.

    A token typically occurs in several bags, but few subsets are shared.
    """
    rng = random.Random(9)
    bags = [
        (key, f"t{key % 45}", [f"w{n}" for n in rng.choices(range(300), k=20)])
        for key in range(60)
    ]
    return [
        *bags,
        (60, "t0", bags[0][2][:4]),
        (61, "other", bags[0][2][:4]),
        (62, "bare", []),
    ]


def test_bucket_prefixes_grow_only_while_shared_by_multiple_bags(table, configure):
    configure({settings.ROWS_PER_TASK.key: 5000})
    signatures = build_count_vectors(
        table(BAG_SCHEMA, generate_large_bags())
    ).selectExpr("key", "terms AS common")
    assignments = collect_sorted_rows(
        enumerate_buckets(grow_bucket_prefixes(signatures, "count(*) > 1")).selectExpr(
            "hex(bucket)", "key"
        )
    )
    overlaps = [
        sorted(set(a[2]) & set(b[2])) for a, b in combinations(generate_large_bags(), 2)
    ]
    shared = {
        subset
        for tokens in overlaps
        for size in range(len(tokens) + 1)
        for subset in combinations(tokens, size)
    }
    assert sum(
        n > 1 for n in Counter(bucket for bucket, _ in assignments).values()
    ) == len(shared)
    assert (
        len(assignments)
        < sum(2 ** len(set(tokens)) for *_, tokens in generate_large_bags()) / 1000
    )


def test_film_neighbor_ids_match_reference_sql(spark, small_dir):
    statement = f"SELECT * EXCLUDE (neighbor_title) FROM ({queries.FILM_NEIGHBORS_SQL})"
    assert_matches_sql(
        queries.film_neighbor_ids(spark, small_dir), statement, small_dir
    )


def test_pair_table_size_is_exact(spark, large_dir):
    histogram = dict(
        collect_sorted_rows(queries.film_score_histogram(spark, large_dir))
    )
    total = sum(histogram.values())
    expected = [
        (
            min_score,
            total,
            sum(n for score, n in histogram.items() if score >= min_score),
        )
        for min_score in (1, 2, 3)
    ]
    assert_rows(queries.approx_pair_table_size(spark, large_dir), expected)


def test_pair_table_size_handles_large_catalog_with_hot_title(spark):
    n = 300_000
    bags = spark.range(n).selectExpr(
        "id", "string(least(id, 7))", "array('a', string(id < 3))"
    )
    bags = bags.toDF("key", "title", "tokens")
    total_pairs = 21 + 7 * (n - 7)
    assert_rows(
        count_pairs_by_threshold(bags),
        [
            (1, total_pairs, total_pairs),
            (2, total_pairs, 9 + 4 * (n - 7)),
            (3, total_pairs, 0),
        ],
    )


def compute_plot_similarities(docs):
    plots = {
        oid: Counter(word.lower() for word in regex.findall(r"\p{L}+", plot or ""))
        for oid, plot in collect_sorted_rows(docs)
    }
    plots = {oid: counts for oid, counts in plots.items() if counts}
    doc_freq = Counter(word for counts in plots.values() for word in counts)
    word_index = {word: n for n, word in enumerate(doc_freq)}
    weights = np.zeros((len(plots), len(doc_freq)))
    for row, counts in enumerate(plots.values()):
        for word, count in counts.items():
            weights[row, word_index[word]] = count * math.log(
                len(plots) / doc_freq[word]
            )
    weights /= np.linalg.norm(weights, axis=1, keepdims=True).clip(min=1e-300)
    cosines = weights @ weights.T
    np.fill_diagonal(cosines, 0)
    return {oid: row for row, oid in enumerate(plots)}, cosines


def compute_top_k_similarity_ratio(docs, neighbors_df):
    doc_index, cosines = compute_plot_similarities(docs)
    neighbors_by_doc = {}
    for oid, rank, neighbor, cosine in sorted(collect_sorted_rows(neighbors_df)):
        assert (
            math.isclose(
                cosine, cosines[doc_index[oid], doc_index[neighbor]], rel_tol=1e-8
            )
            and cosine > 0
        )
        seen = neighbors_by_doc.setdefault(oid, {})
        assert (
            rank == len(seen) + 1 <= 10
            and neighbor not in seen
            and all(cosine <= c for c in seen.values())
        )
        seen[neighbor] = cosine
    return (
        sum(sum(entries.values()) for entries in neighbors_by_doc.values())
        / np.sort(cosines)[:, -10:].sum()
    )


def test_approx_plot_neighbors_are_near_optimal(spark, large_dir):
    docs = read_table(spark, large_dir, "film_docs").select("doc_oid", "plot")
    assert (
        compute_top_k_similarity_ratio(
            docs, queries.approx_plot_neighbors(spark, large_dir)
        )
        > 0.98
    )


@pytest.mark.parametrize("max_loss", [0.1, 0.001])
def test_plot_search_expands_until_loss_is_below_max_loss(spark, medium_dir, max_loss):
    docs = read_table(spark, medium_dir, "film_docs").select("doc_oid", "plot")
    assert (
        compute_top_k_similarity_ratio(
            docs, find_plot_neighbors(docs, max_loss=max_loss, champions=1)
        )
        > 1 - max_loss
    )


def test_plot_neighbors_handle_edge_case_plots(table, strained):
    long_plot = "the " + "filler " * 20_000 + "lighthouse"
    plots = [
        None,
        "",
        "1917 ...",
        "The",
        "THE ÉTÉ",
        "the été\nlighthouse",
        long_plot,
        "the alone",
        *["the same tide"] * 14,
    ]
    docs = table(
        "doc_oid string, plot string",
        [(f"{n:02}", plot) for n, plot in enumerate(plots)],
    )
    assert compute_top_k_similarity_ratio(
        docs, find_plot_neighbors(docs)
    ) == pytest.approx(1)
