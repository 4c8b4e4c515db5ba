"""Test the conversion of JSON arrays to tokens and count vectors against hand-computed examples."""

import json
from collections import Counter

import pytest

from reelkin.functions.json_text import parse_json_array
from reelkin.functions.tokens import (
    first_name_by_role,
    normalize_alnum,
    normalize_spaces,
    words,
)
from reelkin.operators.bags import tokens_from_json_columns
from reelkin.operators.credits import validate_credits
from reelkin.operators.neighbors import recommend_for_item
from reelkin.plans.inputs import load_doc_bags
from reelkin.plans.tokens import approx_frequent_tokens
from reelkin.schemas import FILM_CREDITS, JOB_LIST, NAME_LIST
from tests.compare import assert_rows, collect_sorted_rows


def named(*names):
    return json.dumps([{"name": name} for name in names])


def crew(*members):
    return json.dumps([{"job": job, "name": name} for job, name in members])


@pytest.fixture
def bags(table):
    films = [
        (
            1,
            "Alpha",
            named("space war", "robot", "alien", "extra"),
            named("Sci-Fi", "Action"),
        ),
        (2, "Beta", '{"name": "robot"}', named("Action")),
        (3, "Gamma", named("action"), named("Action")),
        (4, "Gamma", "[]", named("Sci-Fi")),
        (5, "delta", "not a list", "[]"),
        (6, None, "[]", named("Action")),
        (7, "Uncredited", named("robot"), "[]"),
    ]
    first_crew = crew(
        ("Producer", "Zed Po"), ("Director", "Ann Lee"), ("Director", "Max Ray")
    )
    credits = [
        (1, "", named("Ann Lee", "", "Bo Kim", None, "Cy Oh", "Di Fox"), first_crew),
        *[(2, "", named("Ann Lee"), crew(("Director", "Ann Lee")))] * 2,
        (3, "", named("Bo Kim"), crew(("director", "Max Ray"))),
        (4, "", "[]", crew(("Director", None), ("Director", "Max Ray"))),
        (5, "", None, None),
        (6, "", "[null]", "[null]"),
    ]
    return tokens_from_json_columns(
        table("id bigint, title string, keywords string, genres string", films),
        table(FILM_CREDITS, credits),
    )


def test_extracts_tokens_from_keywords_cast_director_and_genres(bags):
    assert {
        film_id: " ".join(tokens) for film_id, _, tokens in collect_sorted_rows(bags)
    } == {
        1: "spacewar robot alien annlee bokim cyoh annlee sci-fi action",
        2: "robot annlee annlee action",
        3: "action bokim action",
        4: "sci-fi",
        5: "",
        6: "action",
    }


@pytest.mark.parametrize(
    ("name", "spaceless", "alphanumeric"),
    [
        ("Zoë O-Neil Jr.", ["zoëo-neiljr."], ["zooneiljr"]),
        ("李安", ["李安"], [""]),
        (" ", [""], [""]),
        ("A\tB\N{NO-BREAK SPACE}C", ["a\tb\N{NO-BREAK SPACE}c"], ["abc"]),
        ("İ ΟΔΟΣ", ["İΟΔΟΣ".lower()], [""]),
        (None, [], []),
    ],
)
def test_normalizes_string_and_array_columns(table, name, spaceless, alphanumeric):
    names_df = table("name string, names array<string>", [(name, name and [name])])
    for column in names_df.columns:
        assert_rows(
            names_df.select(normalize_spaces(column), normalize_alnum(column)),
            [(spaceless, alphanumeric)],
        )


def test_returns_null_when_first_director_is_missing_or_unnamed(table):
    crews = [
        crew(("Writer", "A"), ("Director", "B"), ("Director", "C")),
        crew(("Director", None), ("Director", "C")),
    ]
    crews_df = table(
        "n int, crew string",
        list(enumerate([*crews, crew(("director", "A")), "[]", None])),
    )
    directors_df = crews_df.select(
        "n", first_name_by_role(parse_json_array("crew", JOB_LIST))
    )
    assert_rows(directors_df, enumerate([["B"], None, None, None, None]))


def test_parser_and_validator_agree_on_malformed_json(table):
    # These malformed arrays are synthetic test data.
    valid_cases = {
        '[{"name":"A"},7,{"name":"B"}]': (["A", None, "B"], 3),
        '[null, "{\\"name\\":\\"A\\"}", [], {"name":"B"}]': (
            [None, None, None, "B"],
            3,
        ),
        '\n {"name":"A"} ': (["A"], 1),
        '[null,{"name":"A"},{}]': ([None, "A", None], 2),
        "[]": ([], 0),
    }
    invalid_cases = [
        '[{"name":"A"}] junk',
        '{"name":"A"},{"name":"B"}',
        '[{"name":"A"}',
        '[],"end":1}',
    ]
    invalid_cases += ["7", "null", " ", "[7]]"]
    expected = [
        (text, names, "ok", n, "ok", n) for text, (names, n) in valid_cases.items()
    ]
    expected += [(text, None, "broken", 0, "broken", 0) for text in invalid_cases]
    expected += [(text, None, "missing", 0, "missing", 0) for text in ("", None)]
    validated_df = validate_credits(
        table(FILM_CREDITS, [(n, "", row[0], row[0]) for n, row in enumerate(expected)])
    )
    names = parse_json_array("cast_json", NAME_LIST)["name"]
    assert_rows(
        validated_df.select(
            "cast_json", names, "cast_state", "n_cast", "crew_state", "n_crew"
        ),
        expected,
    )


def test_words_splits_on_non_letters(table):
    assert_rows(
        table("text string", [("L'Été 2nd_try\n夜",), (None,)]).select(words("text")),
        [(["l", "été", "nd", "try", "夜"],), ([],)],
    )


@pytest.mark.parametrize(
    ("title", "expected"),
    [
        ("Alpha", [("Beta", 6), ("Gamma", 3), ("Gamma", 1), ("delta", 0)]),
        (
            "Gamma",
            [
                ("Alpha", 3),
                ("Beta", 2),
                ("Alpha", 1),
                ("Beta", 0),
                ("delta", 0),
                ("delta", 0),
            ],
        ),
        ('x\' OR "a" = "a', []),
    ],
)
def test_recommends_similar_films_for_title(bags, title, expected):
    assert [
        (row.title, row.score)
        for row in recommend_for_item(bags, title).orderBy("rank").collect()
    ] == expected


def test_approx_frequent_tokens_is_exact_for_small_catalog(spark, medium_dir):
    documents = collect_sorted_rows(load_doc_bags(spark, medium_dir))
    doc_freq = Counter(token for _, _, tokens in documents for token in set(tokens))
    assert_rows(
        approx_frequent_tokens(spark, medium_dir),
        [row for row in doc_freq.items() if row[1] >= 0.01 * len(documents)],
    )
