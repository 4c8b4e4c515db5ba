"""Validate models and sketches against exact linear algebra, exact counts and held-out data."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, permutations

import numpy as np
import pytest

from reelkin.learning.clusters import cluster_bags
from reelkin.learning.embeddings import embed_bags
from reelkin.learning.genres import predict_genres
from reelkin.operators.bags import film_names
from reelkin.plans import learning
from reelkin.plans.catalog import approx_duplicate_profile
from reelkin.plans.inputs import load_film_bags, load_stored_pairs, load_seed_baskets
from reelkin.plans.pair_store import approx_score_quantiles
from reelkin.sources.tables import read_table, read_tables
from tests.brute_force import BAG_SCHEMA, dot
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import STRESS_CONF

TINY_CATALOGS = [
    [],
    [(1, None, [])],
    [(1, "A", ["x", "x", ""]), (2, "A", ["", "x", "x"]), (3, "B", []), (4, "C", ["y"])],
]
DOCUMENT_SCHEMA = "doc_oid string, genres array<string>, plot string"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, configure):
    configure(STRESS_CONF if request.param == "awkward_dir" else {})
    return request.getfixturevalue(request.param)


def build_count_matrix(bags):
    vocabulary = sorted({token for _, _, tokens in bags for token in tokens})
    counts = [[tokens.count(token) for token in vocabulary] for _, _, tokens in bags]
    return np.array(counts, float).reshape(len(bags), len(vocabulary))


def collect_values_per_bag(bags, rows):
    assert [row[0] for row in rows] == [bag[0] for bag in bags]
    values = {
        (tuple(sorted(bag[2])), str(row[1]))
        for bag, row in zip(bags, rows, strict=True)
    }
    assert len(values) == len(dict(values)), "equal bags must get equal values"
    return np.array([row[1] for row in rows])


def check_clusters(bags, rows):
    counts = build_count_matrix(bags)
    labels = collect_values_per_bag(bags, rows)
    distances = [
        ((row - counts[labels == label].mean(0)) ** 2).sum()
        for row, label in zip(counts, labels, strict=True)
    ]
    assert set(labels) <= set(range(20)) and [row[2] for row in rows] == pytest.approx(
        distances, abs=1e-9
    )
    return sum(distances)


def check_embeddings(bags, rows):
    counts = build_count_matrix(bags)
    embeddings = collect_values_per_bag(bags, rows).reshape(len(bags), 32)
    assert (embeddings**2).sum() >= 0.97 * (
        np.linalg.svd(counts, compute_uv=False)[:32] ** 2
    ).sum()
    # Projecting onto orthonormal directions leaves a residual Gram matrix, which must be positive semidefinite.
    assert (
        np.linalg.eigvalsh(counts @ counts.T - embeddings @ embeddings.T).min(initial=0)
        > -1e-8
    )


def test_clusters_explain_more_variance_than_random_assignment(spark, data_dir):
    bags = collect_sorted_rows(load_film_bags(spark, data_dir))
    n = len(bags)
    total_ss = build_count_matrix(bags).var(0).sum() * len(bags)
    assert (
        check_clusters(
            bags, collect_sorted_rows(learning.film_clusters(spark, data_dir))
        )
        <= 0.94 * (n - 20) / (n - 1) * total_ss
    )


def test_large_vocabulary_produces_no_tiny_clusters(spark, large_dir):
    sizes = dict(
        collect_sorted_rows(
            learning.film_clusters(spark, large_dir).groupBy("cluster").count()
        )
    )
    assert len(sizes) == 20 and min(sizes.values()) > 10


def test_clusters_separate_groups_that_differ_only_in_rarer_tokens(table):
    common_tokens = [f"common{n}" for n in range(45)]
    bags = [
        (key, "", [*common_tokens, *(f"{key % 4}-{n}" for n in range(3)), f"own{key}"])
        for key in range(60)
    ]
    result = (
        cluster_bags(table(BAG_SCHEMA, bags), k=4)
        .selectExpr("key % 4", "cluster")
        .distinct()
    )
    assert sorted(cluster for _, cluster in collect_sorted_rows(result)) == [0, 1, 2, 3]


def test_embeddings_approximate_truncated_svd(spark, data_dir):
    check_embeddings(
        collect_sorted_rows(load_film_bags(spark, data_dir)),
        collect_sorted_rows(learning.film_embeddings(spark, data_dir)),
    )


@pytest.mark.parametrize("bags", TINY_CATALOGS)
def test_models_handle_tiny_catalogs(table, bags):
    check_clusters(bags, collect_sorted_rows(cluster_bags(table(BAG_SCHEMA, bags))))
    check_embeddings(bags, collect_sorted_rows(embed_bags(table(BAG_SCHEMA, bags))))


def test_genre_classifier_beats_majority_baseline_on_held_out_plots(spark, medium_dir):
    rows = collect_sorted_rows(learning.genre_from_plot(spark, medium_dir))
    train_counts = Counter(label for _, label, split, _ in rows if split == "train")
    test_rows = [
        (label, predicted) for _, label, split, predicted in rows if split == "test"
    ]
    assert len(test_rows) >= 50 and {predicted for *_, predicted in rows} <= set(
        train_counts
    )
    assert sum(label != predicted for label, predicted in test_rows) <= 0.4 * sum(
        label != train_counts.most_common(1)[0][0] for label, _ in test_rows
    )


def test_genre_classifier_learns_every_label_and_word(table):
    def make_plot(label, words):
        return " ".join(
            [
                "the",
                *(
                    f"{label}x{n}".translate(str.maketrans("0123456789", "abcdefghij"))
                    for n in words
                ),
            ]
        )

    docs = [
        (f"{label}-7", [f"g{label}"], make_plot(label, range(60)))
        for label in range(300)
    ]
    docs += [
        (f"{label}-0", [f"g{label}"], make_plot(label, [59])) for label in range(300)
    ]
    assert_rows(
        predict_genres(table(DOCUMENT_SCHEMA, docs)).selectExpr("label = predicted"),
        [(True,)] * 600,
    )


def test_genre_classifier_handles_little_or_no_training_data(table):
    unusable = [
        ("a0", ["War"], "tanks"),
        ("b7", ["李", None], "?"),
        ("c7", ["War"], ""),
        ("d7", ["War"], None),
    ]
    assert_rows(
        predict_genres(table(DOCUMENT_SCHEMA, unusable)),
        [("a0", "war", "test", None), ("b7", None, "unlabeled", None)],
    )
    for plot in ("1917", "robots"):
        result = predict_genres(
            table(DOCUMENT_SCHEMA, [*unusable, ("e7", ["", "Sci-Fi"], plot)])
        )
        assert_rows(result.select("predicted"), [("scifi",)] * 3)


def split_and_count_visitor_picks(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    cooccurrences = set()
    for visitor, requested_at, seeds in collect_sorted_rows(
        load_seed_baskets(spark, data_dir)
        .select("visitor_id", "requested_at", "seeds")
        .dropna()
    ):
        if requested_at < datetime(2025, 3, 24):
            train[visitor].update(seeds)
            cooccurrences.update((visitor, pair) for pair in permutations(seeds, 2))
        else:
            holdout[visitor].update(seeds)
    return (
        train,
        holdout,
        Counter(title for picks in train.values() for title in picks),
        Counter(pair for _, pair in cooccurrences),
    )


def test_visitor_recommendations_match_reference_model(spark, data_dir):
    train, _, popularity, pair_counts = split_and_count_visitor_picks(spark, data_dir)
    expected = []
    for visitor, picks in train.items():
        affinities = {
            title: max(
                pair_counts[pick, title] / (popularity[pick] + 10) for pick in picks
            )
            for title in popularity.keys() - picks
        }
        ranked = sorted(
            (-(popularity[title] / len(train) + affinity), title)
            for title, affinity in affinities.items()
        )
        expected += [
            (visitor, rank, title) for rank, (_, title) in enumerate(ranked[:12], 1)
        ]
    assert_rows(learning.visitor_recommend(spark, data_dir), expected)


def test_visitor_recommendations_beat_popularity_baseline_on_later_baskets(
    spark, large_dir
):
    train, holdout, popularity, _ = split_and_count_visitor_picks(spark, large_dir)
    popular = sorted(popularity, key=lambda title: (-popularity[title], title))
    baseline_hits = sum(
        bool(holdout[v].intersection([t for t in popular if t not in picks][:12]))
        for v, picks in train.items()
    )
    visitors_with_hits = {
        visitor
        for visitor, _, title in collect_sorted_rows(
            learning.visitor_recommend(spark, large_dir)
        )
        if title in holdout[visitor]
    }
    assert len(visitors_with_hits) > 1.2 * baseline_hits


def test_field_weights_match_ridge_regression(spark, data_dir):
    films = {}
    for _, title, *fields in sorted(
        collect_sorted_rows(
            film_names(*read_tables(spark, data_dir, "films", "film_credits"))
        )
    ):
        films.setdefault(
            title,
            [
                Counter(name.replace(" ", "").lower() for name in names)
                for names in fields
            ],
        )
    baskets = collect_sorted_rows(
        read_table(spark, data_dir, "basket_requests").select("titles")
    )
    positive_pairs = {
        pair
        for (titles,) in baskets
        for pair in combinations(sorted(set(titles) - {None}), 2)
    }
    examples = list(
        {
            (min(a, b), max(a, b))
            for a, b, *_ in collect_sorted_rows(load_stored_pairs(spark, data_dir))
            if a != b and {a, b} <= films.keys()
        }
    )
    features = np.vstack(
        [[[*map(dot, films[a], films[b]), 1] for a, b in examples], np.eye(5)]
    )
    weights = np.linalg.lstsq(
        features, [float(pair in positive_pairs) for pair in examples] + [0] * 5
    )[0].tolist()
    names = ("keywords", "cast", "director", "genres", "intercept")
    assert_rows(
        learning.field_weight_fit(spark, data_dir),
        zip(names, weights, [len(examples)] * 5, strict=True),
    )


def test_approx_duplicate_profile_is_within_tolerance(spark, data_dir):
    result = collect_sorted_rows(approx_duplicate_profile(spark, data_dir))
    assert len(result) == 5
    for source, n_rows, *estimates in result:
        rows = read_table(spark, data_dir, source).collect()
        titles = {
            value
            for row in rows
            for name, value in row.asDict().items()
            if name.startswith("title")
        }
        assert n_rows == len(rows) and estimates == pytest.approx(
            [len(set(map(repr, rows))), len(titles)], rel=0.02
        )


def test_approx_score_quantiles_are_within_rank_error(spark, data_dir):
    scores = defaultdict(list)
    for a, b, score, _ in collect_sorted_rows(
        load_stored_pairs(spark, data_dir).where("title_i <> title_j")
    ):
        scores[a].append(score)
        scores[b].append(score)
    result = collect_sorted_rows(approx_score_quantiles(spark, data_dir))
    assert {title: n for title, n, *_ in result} == {
        title: len(values) for title, values in scores.items()
    }
    for title, n, *estimates in result:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in [
                score
                for rank, score in enumerate(sorted(scores[title]), 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
