"""Compare indexed pattern matching with a brute-force cross join, and test pagination edge cases."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    regexp_instr,
    regexp_like,
    repeat,
    spark_partition_id,
)

from reelkin.functions.patterns import (
    fold_case,
    to_case_insensitive_regex,
    is_valid_pattern,
    required_literals,
    to_stack_safe_regex,
    try_match,
)
from reelkin.jobs.serving import run_document_searches, answer_searches
from reelkin.operators import search
from reelkin.operators.pattern_join import match_patterns
from reelkin.operators.ranking import paginate
from reelkin.plans.search import any_field_search
from reelkin.sources.scratch import materialize
from reelkin.sources.stored import StoredTable
from reelkin.sources.tables import read_tables
from tests.compare import assert_rows, collect_sorted_rows

WORDS = [
    "the",
    "tide",
    "War",
    "ÉTÉ",
    "straße",
    "İz",
    "ıs",
    "ΟΔΟΣ",
    "夜の",
    "🎬",
    " ",
    "a",
    "2",
    "\n",
    "]",
    "}",
    "-",
]
REGEX_FRAGMENTS = r"""
( ) ( ) | | ? * + {0} {0,2} ^ $ . [ ] [^ [ab] [^]a] [a[b]]
\b \d \. \\ \Q \E \x61 \p{L} \1 (?: (?! (?<= (?x) (?-i) #
""".split()


def filter_valid_patterns(patterns):
    return materialize(
        patterns.select("query_text").distinct().where(is_valid_pattern("query_text"))
    )


def test_indexed_search_matches_brute_force_on_random_patterns(table, monkeypatch):
    monkeypatch.setattr("reelkin.operators.pattern_join.SCAN_BATCH_CHARS", 10_000)
    rng = random.Random(0)
    patterns = [
        "".join(rng.choices(WORDS * 3 + REGEX_FRAGMENTS, k=rng.randint(0, 7)))
        for _ in range(12_000)
    ]
    word_variants = (
        WORDS
        + [word.upper() for word in WORDS]
        + [word.lower() for word in WORDS]
        + ["iz", "is", "(", ".", "\\"]
    )
    texts = table(
        "id int, text string",
        [(n, "".join(rng.choices(word_variants, k=n % 9))) for n in range(150)]
        + [(-1, None)],
    )
    patterns = table("query_text string", list(zip([None, *patterns])))
    expected = (
        filter_valid_patterns(patterns)
        .crossJoin(texts)
        .where(regexp_like("text", to_case_insensitive_regex("query_text")))
    )
    assert_rows(
        match_patterns(patterns, texts).select("query_text", "id"),
        collect_sorted_rows(expected.drop("text")),
    )


def test_fold_case_normalizes_all_regex_equivalent_characters(table):
    cased = [
        chr(code) for code in range(0x1F000) if chr(code).lower() != chr(code).upper()
    ]
    letters = materialize(
        table("letter string", list(zip(cased))).withColumn(
            "folded", fold_case("letter")
        )
    )
    pairs = (
        letters.repartition(4)
        .crossJoin(broadcast(letters.toDF("other", "other_folded")))
        .where("folded <> other_folded")
    )
    assert pairs.where(
        regexp_instr(repeat("other", 2), to_case_insensitive_regex(repeat("letter", 2)))
        > 0
    ).isEmpty()


@pytest.mark.parametrize(
    ("pattern", "required"),
    [
        ("^the .*road", [["THE ", "ROAD"]]),
        ("nights? over", [["NIGHT", " OVER"]]),
        ("(key|storm) of", [[" OF"]]),
        ("(key|gr[ae]y)", [["KEY"], ["GR", "Y"]]),
        ("(?x) a b", [[]]),
    ],
)
def test_required_literals(table, pattern, required):
    result = (
        table("pattern string", [(pattern,)])
        .select(required_literals("pattern"))
        .first()[0]
    )
    assert [list(filter(None, alternative)) for alternative in result] == required


@pytest.mark.parametrize(
    ("folder", "first_wave"),
    [("medium_dir", search.FIRST_WAVE), ("medium_dir", 100), ("awkward_dir", 2)],
)
def test_any_field_search_returns_first_matching_documents(
    spark, request, monkeypatch, folder, first_wave
):
    monkeypatch.setattr(search, "FIRST_WAVE", first_wave)
    data_dir = request.getfixturevalue(folder)
    patterns, docs = read_tables(spark, data_dir, "search_requests", "film_docs")
    field_exprs = {
        "cast_names": "cast_names",
        "directors": "directors",
        "genres": "genres",
        "plot": "array(plot)",
        "title": "array(title)",
    }
    match_exprs = ", ".join(
        f"if(exists({expr}, t -> t RLIKE '(?iu)' || query_text), '{name}', NULL)"
        for name, expr in field_exprs.items()
    )
    expected = (
        docs.repartition(4)
        .crossJoin(filter_valid_patterns(patterns))
        .selectExpr(
            "query_text",
            "doc_oid",
            "title",
            f"array_compact(array({match_exprs})) AS fields",
        )
        .where("size(fields) > 0")
        .selectExpr(
            "query_text",
            "row_number() OVER (PARTITION BY query_text ORDER BY doc_oid) AS rank",
            "* EXCEPT (query_text)",
        )
    )
    assert_rows(
        any_field_search(spark, data_dir),
        collect_sorted_rows(expected.where("rank <= 10")),
    )


def test_matching_parallelism_scales_with_text_volume(spark, table, configure):
    configure({"spark.reelkin.taskBytes": 1 << 16})

    def get_max_rows_per_task(n_texts):
        texts = spark.range(n_texts).selectExpr(
            "id", "concat('tide after tide ', id) AS text"
        )
        patterns = table("query_text string", [("tide|after",)])
        result = match_patterns(
            patterns,
            texts,
            lambda matches: matches.withColumn("task", spark_partition_id()),
        )
        assert_rows(result.select("id"), zip(range(n_texts)))
        return result.groupBy("task").count().agg(F.max("count")).first()[0]

    assert get_max_rows_per_task(4000) < 1.5 * get_max_rows_per_task(1000)


def test_finds_match_at_end_of_long_text(table):
    texts = table("id int, text string", [(1, "é" * 300_000 + " lighthouse")])
    assert_rows(
        match_patterns(table("query_text string", [("LIGHTHOUSE$",)]), texts),
        [("LIGHTHOUSE$", 1, False)],
    )


@pytest.mark.parametrize(
    ("matches", "page", "ids", "links"),
    [
        (12, 0, range(12), (-1, -1)),
        (13, 0, range(12), (-1, 1)),
        (13, 1, [12], (0, -1)),
        (13, 2, [], ()),
    ],
)
def test_pagination_boundaries(spark, matches, page, ids, links):
    assert_rows(
        paginate(spark.range(matches), "id", page),
        [(n, slot, *links) for slot, n in enumerate(ids, 1)],
    )


def test_paginate_rejects_negative_page(spark):
    with pytest.raises(ValueError, match="negative"):
        paginate(spark.range(3), "id", -1)


@pytest.mark.parametrize("size", [1, 3])
def test_search_pages_returns_each_match_exactly_once(spark, table, size):
    catalog = spark.range(6).selectExpr(
        "id", "'Tide' AS title", "'' AS poster", "'' AS tagline"
    )
    searches = table(
        "search_id bigint, query_text string, page int",
        [(page, "tide", page) for page in [*range(8), 2**31 - 1]],
    )
    result = search.search_pages(searches, catalog, size).rows.select(
        "search_id", "slot", "id", "next_page"
    )
    assert_rows(
        result,
        [
            (n // size, n % size + 1, n, n // size + 1 if n < 6 - size else -1)
            for n in range(6)
        ],
    )


def test_search_pages_supports_deep_pagination(spark, table):
    catalog = spark.range(3000).selectExpr(
        "id", "'Tide' AS title", "'' AS poster", "'' AS tagline"
    )
    searches = table(
        "search_id bigint, query_text string, page int",
        [(1, "tide", 200), (2, "", 249), (3, "t", 1)],
    )
    result = (
        search.search_pages(searches, catalog)
        .rows.where("slot = 12")
        .select("search_id", "id", "next_page")
    )
    assert_rows(result, [(1, 2411, 201), (2, 2999, -1), (3, 23, 2)])


def test_patterns_without_literals_need_no_shuffle_or_join(table, capsys):
    def print_plan(matches):
        capsys.readouterr()
        matches.explain()
        return matches

    texts = table("id int, text string", [(1, "ab"), (2, "abcd")])
    result = match_patterns(
        table("query_text string", [("^.{1,3}$",)]), texts, print_plan
    )
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan and "Join" not in plan
    assert_rows(result, [("^.{1,3}$", 1, False)])


def test_stack_safe_regex_is_equivalent_to_original(table):
    rng = random.Random(1)
    loops = [
        r"(.|\n)*",
        "(?:a|b)+",
        r"([ab]|\d|É){2,}",
        r"(\.|\\)*?",
        r"(a|[^b])*+",
        "( |a)*",
    ]
    patterns = [
        "".join(
            rng.choices(loops * 4 + REGEX_FRAGMENTS + list("abé"), k=rng.randint(1, 4))
        )
        for _ in range(3000)
    ]
    texts = table(
        "text string",
        [("".join(rng.choices("ab\n\r2é.\\(|)* 🎬", k=n % 7)),) for n in range(60)],
    )
    pairs = filter_valid_patterns(
        table("query_text string", list(zip(patterns)))
    ).crossJoin(texts)
    # In case-insensitive mode, the JVM cannot match a backreference to an emoji with either form of the regex.
    pairs = pairs.where(
        ~(col("text").contains("🎬") & col("query_text").contains(r"\1"))
    )
    result = pairs.withColumn(
        "found", try_match("text", to_stack_safe_regex("query_text"))
    )
    assert_rows(
        result.where(
            ~col("found").eqNullSafe(
                regexp_like("text", to_case_insensitive_regex("query_text"))
            )
        ),
        [],
    )


def test_regex_stack_overflow_does_not_affect_other_searches(spark, table, tmp_path):
    long_text = "the " + "ab\ncd " * 20_000 + "the end"
    safe_regex = r"the(.|\n)*the"
    deep_regex = r"the( ab|\scd)* the"
    requests = table(
        "search_id bigint, query_text string, page_no int",
        [(0, safe_regex, 0), (1, deep_regex, 0), (2, "end$", 0), (3, "^.$", 0)],
    )
    films = table(
        "id bigint, title string, poster string, tagline string",
        [(1, long_text, "", ""), (2, "x", "", "")],
    )
    array_exprs = (
        f"array('none') AS {name}" for name in ("cast_names", "genres", "directors")
    )
    docs = films.selectExpr(
        "string(id) AS doc_oid", "'Any' AS title", "title AS plot", *array_exprs
    )
    result = run_document_searches(requests, docs, str(tmp_path / "docs")).rows
    assert_rows(
        result.select("query_text", "doc_oid"),
        [(safe_regex, "1"), ("end$", "1"), ("^.$", "2")],
    )
    pages = answer_searches(requests, films, str(tmp_path / "films")).rows
    assert_rows(pages.select("search_id", "id"), [(0, 1), (2, 1), (3, 2)])
    for job in ("docs", "films"):
        skipped = StoredTable(spark, str(tmp_path / job / "skipped")).read()
        assert_rows(
            skipped.select("query_text", "reason"), [(deep_regex, "pattern_too_deep")]
        )
    assert_rows(
        search.count_search_hits(requests, films).where("status <> 'ok'"),
        [(deep_regex, 1, "undecided", None, None)],
    )
    assert search.filter_regex(films, "title", safe_regex).count() == 1
    with pytest.raises(Exception, match="recurses too deeply"):
        search.filter_regex(films, "title", deep_regex).count()
