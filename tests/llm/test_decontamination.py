"""Test containment search against a brute-force comparison of items and documents. The test items are synthetic."""

import random

import pytest

from reelkin.llm import decontamination, queries
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    generate_text,
    shingles,
    run_duckdb_query,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("threshold", "limits"), [(0.8, "spark"), (0.5, "tiny_blocks")]
)
def test_containment_matches_brute_force_across_text_lengths(
    request, documents, table, threshold, limits
):
    request.getfixturevalue(limits)
    rng = random.Random(0)
    items = list(
        enumerate(
            [
                *(
                    generate_text(rng, size)
                    for size in (2, 5, 6, 9, 14, 19, 20, 36, 70, 300)
                ),
                None,
                "",
                " ",
            ]
        )
    )
    texts = [
        None,
        "",
        items[0][1],
        " ".join(text for _, text in items[:10]),
        generate_text(rng, 50_000) + " " + items[4][1],
    ]
    for _, item in items[:10] * 6:
        words = replace_random_words(
            rng, item, rng.randint(0, 1 + item.count(" ") // 15)
        ).split()
        split_index = rng.randint(0, len(words))
        texts += [
            " ".join(
                [
                    generate_text(rng, 90),
                    *words[:split_index],
                    generate_text(rng, rng.choice([0, 200])),
                    *words[split_index:],
                ]
            )
        ]
        texts += [
            f"{generate_text(rng, 30)}\n{' '.join(item.upper().split()[rng.randint(0, 3) :])}"
        ]
    shingle_sets = [
        (item_id, item_set) for item_id, text in items if (item_set := shingles(text))
    ]
    scores = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in enumerate(map(shingles, texts))
        for item_id, item_set in shingle_sets
    ]
    result_df = decontamination.find_contained_items(
        documents(list(enumerate(texts))),
        table(BENCHMARK_ITEM_SCHEMA, items * 2),
        threshold,
    )
    assert_rows(
        result_df.select("identity.doc_id", "item_id", "containment"),
        [row for row in scores if row[2] >= threshold],
    )
    assert threshold in {containment for *_, containment in scores}


def test_handles_null_ids_ties_and_duplicate_rows(documents, table):
    rng = random.Random(1)
    first = generate_text(rng, 20)
    second = generate_text(rng, 20)
    clean = generate_text(rng, 99)
    items_df = table(
        BENCHMARK_ITEM_SCHEMA, [(9, first), (8, first), (None, second)]
    ).selectExpr("*", *CONFLICTING_COLUMNS)
    docs_df = documents(
        [(1, first), (1, first), (1, clean), (None, f"{clean} {second}"), (2, None)]
    )
    expected = (
        [(1, True, 2, 8, 1.0)] * 2
        + [(None, True, 1, None, 1.0)]
        + [(n, False, 0, None, None) for n in (1, 2)]
    )
    assert_rows(decontamination.build_contamination_report(docs_df, items_df), expected)
    assert_rows(
        decontamination.drop_contaminated(docs_df, items_df),
        collect_sorted_rows(documents([(1, clean), (2, None)])),
    )


def test_handles_empty_inputs(documents, table):
    assert decontamination.find_contained_items(
        documents([]), table(BENCHMARK_ITEM_SCHEMA, [(1, "a b c d e f")])
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            documents([(1, "a b c d e f")]), table(BENCHMARK_ITEM_SCHEMA, [])
        ).count()
        == 1
    )


def test_matches_duckdb_on_sample_corpus(spark, medium_dir):
    expected = run_duckdb_query(queries.BENCHMARK_CONTAMINATION_SQL, medium_dir)
    assert_rows(queries.benchmark_contamination(spark, medium_dir), expected)
    assert any(contaminated for _, contaminated, *_ in expected)
