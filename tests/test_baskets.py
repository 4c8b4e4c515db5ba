"""Test basket validation and recommendations on hand-computed examples, and title suggestions against brute force."""

import random

import pytest

from reelkin.operators.baskets import validate_basket
from reelkin.operators.pair_store import top_pairs_for_seeds
from reelkin.operators.recommend import recommend_for_basket
from reelkin.operators.spelling import suggest_titles
from reelkin.plans.baskets import unknown_title_suggestions
from reelkin.sources.tables import read_table
from tests.compare import assert_rows, collect_sorted_rows

PAIR_SCHEMA = "title_i string, title_j string, score double"
CARD_SCHEMA = "id bigint, title string, poster string, tagline string"
SCORES = [
    ("S1", "S2", 9),
    ("A", "S1", 5),
    ("B", "S2", 4),
    ("A", "S2", 3),
    ("S1", "Z", 2),
    ("B", "S1", 1),
    ("S2", "Z", 0),
]


def recommended(table, titles, k, combine="last_seen"):
    cards_df = table(
        CARD_SCHEMA, [(n, title, None, None) for n, title in enumerate(titles)]
    )
    baskets_df = table(
        "basket_id bigint, seeds array<string>", [(1, ["S1", "S2", "unknown"])]
    )
    rows = (
        recommend_for_basket(
            table(PAIR_SCHEMA, SCORES * 2), cards_df, baskets_df, k, combine
        )
        .orderBy("rank")
        .collect()
    )
    return " ".join(f"{row.title}{row.score:.0f}" for row in rows)


@pytest.mark.parametrize(
    ("k", "last_seen", "best"),
    [(2, "A5 B4", "A5 B4"), (3, "B4 A3 Z2", "A5 B4 Z2"), (4, "A3 B1 Z0", "A5 B4 Z2")],
)
def test_score_is_last_seen_or_max_before_top_k_cutoff(table, k, last_seen, best):
    assert recommended(table, "ABZ", k) == last_seen
    assert recommended(table, "ABZ", k, "max") == best


def test_cards_are_joined_after_top_k_cutoff(table):
    assert recommended(table, "BBZ", 2) == "B4 B4"


def test_rejects_unknown_combine_mode(table):
    with pytest.raises(ValueError, match="combine"):
        recommended(table, "A", 2, "sum")


def test_top_pairs_use_first_two_seeds_and_include_seed_to_seed_pair(table):
    result_df = top_pairs_for_seeds(
        table(PAIR_SCHEMA, [*SCORES, ("A", "B", 20)]), ["S1", "S2", "A"], k=2
    )
    assert_rows(result_df, [("S1", "S2", 9, 1), ("A", "S1", 5, 2)])


def test_basket_validation(table):
    catalog_df = table(
        "title string", [("Alpha",), ("Beta",), ("Gamma",), ("Gamma",), (None,)]
    )
    cases = [
        ([], "empty", 0, None, None),
        (["Alpha", "Beta"], "ok", 2, 2, None),
        (["Nope", "Alpha", "alpha"], "unknown_title", 3, 1, "Nope,alpha"),
        (["Alpha", "Beta", "Nope", ""], "too_many", 4, None, None),
        (["Alpha", "Alpha"], "ok", 2, 1, None),
        (["Gamma", "Nope"], "unknown_title", 2, 2, "Nope"),
        ([None], "unknown_title", 1, 0, ""),
        (["x", None, "x"], "unknown_title", 3, 0, "x,,x"),
    ]
    baskets_df = table(
        "basket_id bigint, titles array<string>",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    assert_rows(validate_basket(baskets_df, catalog_df).drop("basket_id"), cases)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def nearest(title, catalog):
    candidates = (
        candidate
        for candidate in catalog
        if candidate and abs(len(candidate.lower()) - len(title.lower())) <= 2
    )
    distance, suggestion = min(
        (
            (edit_distance(title.lower(), candidate.lower()), candidate)
            for candidate in candidates
        ),
        default=(3, ""),
    )
    return (suggestion, distance) if distance <= 2 else (None, None)


def test_suggestions_match_brute_force_within_two_edits(table):
    rng, alphabet = random.Random(0), "abcAÉé 🎬"

    def misspell(title):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(title))
            title = (
                title[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + title[pos + rng.randint(0, 1) :]
            )
        return title

    catalog = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, *range(3, 25), *range(3, 25), 90]
    ] + [None]
    query_titles = {misspell(title) for title in catalog[1:-1] for _ in range(60)} - {
        ""
    }
    result_df = suggest_titles(
        table("title string", list(zip(query_titles))),
        table("title string", list(zip(catalog))),
    )
    assert_rows(
        result_df, [(title, *nearest(title, catalog)) for title in query_titles]
    )


def test_suggestions_for_numbered_series(table, monkeypatch):
    monkeypatch.setattr("reelkin.operators.spelling.MAX_SHARING", 8)
    rng = random.Random(0)
    catalog = {f"Untitled Project {rng.randrange(10**5)}" for _ in range(150)}
    query_titles = {
        f"{rng.choice(['Untitled', 'untitld'])} Project {rng.randrange(10 ** rng.randint(3, 7))}"
        for _ in range(150)
    }
    result_df = suggest_titles(
        table("title string", list(zip(query_titles))),
        table("title string", list(zip(catalog))),
    )
    assert_rows(
        result_df, [(title, *nearest(title, catalog)) for title in query_titles]
    )


def test_suggestions_for_many_short_titles(table, monkeypatch):
    monkeypatch.setattr("reelkin.operators.spelling.MAX_SHARING", 3)
    rng = random.Random(0)
    catalog = {
        "".join(rng.choices("abcdeFGé夜🎬\n", k=rng.randint(1, 3))) for _ in range(90)
    }
    query_titles = {
        "".join(rng.choices("abcfgxyzÉ夜🎬\n", k=rng.randint(1, 5))) for _ in range(300)
    }
    result_df = suggest_titles(
        table("title string", list(zip(query_titles))),
        table("title string", list(zip(catalog))),
    )
    assert_rows(
        result_df, [(title, *nearest(title, catalog)) for title in query_titles]
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_unknown_title_suggestions_include_basket_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog = {
        title
        for (title,) in collect_sorted_rows(
            read_table(spark, data_dir, "films").select("title")
        )
    }
    baskets = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "basket_requests").select("basket_id", "titles")
        )
    ).values()
    unknown_titles = {
        title for titles in baskets for title in titles if title
    } - catalog
    expected = [
        (title, sum(title in titles for titles in baskets), *nearest(title, catalog))
        for title in unknown_titles
    ]
    assert_rows(unknown_title_suggestions(spark, data_dir), expected)
