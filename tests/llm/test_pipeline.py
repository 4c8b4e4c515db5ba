"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import corpus_pipeline
from reelkin.llm import bpe
from reelkin.llm.queries import RANKS_FILE
from reelkin.llm.vocabulary import get_tokenizer_path
from reelkin.sources.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import replace_random_words, generate_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, documents, table, tmp_path):
    rng = random.Random(0)
    clean = [(n, generate_text(rng, 150)) for n in [*range(20), None]]
    benchmark_text = generate_text(rng, 20)
    body = generate_text(rng, 300)
    # The email address is synthetic test data.
    pii_row = (30, f"{body} ann@example.org")
    redacted_row = (30, f"{body} <EMAIL>")
    contaminated = [(31, f"{generate_text(rng, 200)} {benchmark_text}")]
    duplicates = [
        clean[0],
        (32, clean[1][1]),
        (33, replace_random_words(rng, clean[2][1], 1)),
    ]
    low_quality = [(34, "$$$ ### " * 50), (35, None), (36, "")]
    docs_df = documents([*clean, pii_row, *contaminated, *duplicates, *low_quality])
    write_corpus(tmp_path, table, docs_df, [(1, benchmark_text)])
    extra_rows_by_stage = [
        [pii_row, *contaminated, *duplicates],
        [pii_row, *contaminated],
        [pii_row],
        [redacted_row],
    ]
    for (_, stage), extra_rows in zip(
        corpus_pipeline.STAGES, extra_rows_by_stage, strict=False
    ):
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(
            docs_df := result_df, collect_sorted_rows(documents(clean + extra_rows))
        )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(RANKS_FILE)).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert_rows(decoded_df, [*clean, redacted_row])


def test_handles_empty_corpus(spark, documents, table, tmp_path):
    write_corpus(tmp_path, table, documents([]), [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
