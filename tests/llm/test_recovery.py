"""Test that task retries produce complete results, with no missing or duplicate rows."""

import hashlib
import random

import corpus_pipeline
from reelkin.llm import repeats, vector_search
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import replace_random_words, generate_text, write_corpus


def test_pipeline_recovers_from_task_failures(
    spark, documents, table, tmp_path, lose_tasks
):
    rng = random.Random(0)
    clean = [(n, generate_text(rng, 150)) for n in range(20)]
    benchmark_text = generate_text(rng, 20)
    rejected = [
        (30, clean[0][1]),
        (31, replace_random_words(rng, clean[1][1], 1)),
        (32, f"{generate_text(rng, 200)} {benchmark_text}"),
        (33, "#$" * 99),
    ]
    write_corpus(tmp_path, table, documents(clean + rejected), [(1, benchmark_text)])
    lose_tasks()
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        result_df,
        [(doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in clean],
    )


def test_repeat_removal_recovers_from_task_failures(documents, lose_tasks):
    rng = random.Random(1)
    passage = generate_text(rng, 40)
    prefixes = [generate_text(rng, 30) for _ in range(9)]
    lose_tasks()
    result_df = repeats.remove_repeats(
        documents(
            [(-1, passage), *((n, f"{prefixes[n]}{n}{passage}") for n in range(9))]
        )
    )
    assert_rows(
        result_df.selectExpr("doc_id", "string(kept)"),
        [(-1, passage), *((n, f"{prefixes[n]}{n}") for n in range(9))],
    )


def test_vector_search_recovers_from_task_failures(table, lose_tasks):
    rng = random.Random(2)
    rows = [(vec_id, [rng.gauss() for _ in range(8)]) for vec_id in range(200)]
    vectors_df = table("vec_id long, embedding array<double>", rows)
    expected = collect_sorted_rows(
        vector_search.search(
            vector_search.build_index(vectors_df, shard_rows=128), vectors_df, k=3
        )
    )
    lose_tasks()
    assert_rows(
        vector_search.search(
            vector_search.build_index(vectors_df, shard_rows=128), vectors_df, k=3
        ),
        expected,
    )
