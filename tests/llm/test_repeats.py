"""Test suffix sorting and repeated-substring removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.repeats import remove_repeats
from reelkin.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.compare import assert_rows
from tests.llm.samples import replace_random_words, generate_text, read_corpus_rows


def brute_force_repeats(rows, length):
    docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for rank, data in docs:
        for pos in range(len(data) - length + 1):
            first_seen[data[pos : pos + length]] = min(
                first_seen.get(data[pos : pos + length], (rank, pos)), (rank, pos)
            )
    for (doc_id, _), (rank, data) in zip(rows, docs, strict=True):
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_seen[data[pos : pos + length]] < (rank, pos):
                repeat_mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    marked=st.lists(
        st.tuples(st.sampled_from([0, 0, 1, 97, 97, 97, 98, 255]), st.booleans()),
        max_size=120,
    ),
    depth=st.sampled_from([1, 8, 13, 200]),
)
def test_suffix_order_and_lcp_array_match_brute_force(marked, depth):
    text = bytes(byte for byte, _ in marked)
    data = np.frombuffer(text, np.uint8)
    positions = np.flatnonzero([is_selected for _, is_selected in marked])
    order = sort_suffixes(data, positions, depth)
    prefixes = [text[pos : pos + depth].ljust(depth, b"\0") for pos in order]
    assert sorted(order) == positions.tolist() and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert compute_lcp_array(data, order, depth).tolist() == expected


@pytest.mark.parametrize("length", [9, 100])
def test_remove_repeats_handles_duplicates_overlaps_and_edge_cases(
    documents, any_blocks, length
):
    rng = random.Random(length)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 40)
    line = generate_text(rng, 9)
    texts = [base] * 12 + [replace_random_words(rng, base, 2) for _ in range(10)]
    texts += [
        f"{generate_text(rng, 25)} {shared} {generate_text(rng, 25)}"
        for shared in (passage, line)
        for _ in range(12)
    ]
    texts += [
        None,
        "",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "\0" * 350,
        "é🎬" * 200,
        base[:99],
        base[5:105],
        base[-60:],
    ]
    texts += [passage[:70], passage[70:], generate_text(rng, 15_000) + passage * 2]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    unrelated_text = generate_text(rng, 40)
    rows += [
        (None, base),
        (None, unrelated_text),
        (900, unrelated_text),
        (900, unrelated_text),
        (900, "shifted " + unrelated_text),
    ]
    assert_rows(
        remove_repeats(documents(rows), length), brute_force_repeats(rows, length)
    )


def test_remove_repeats_collapses_long_single_byte_run(documents):
    result_df = remove_repeats(documents([(1, "a" * 600_000), (2, "a" * 100)]))
    assert_rows(
        result_df,
        [
            (1, 600_000, [{"start": 1, "end": 600_000}], b"a"),
            (2, 100, [{"start": 0, "end": 100}], b""),
        ],
    )


def test_remove_repeats_handles_empty_input_and_short_texts(documents):
    assert remove_repeats(documents([])).isEmpty()
    assert_rows(
        remove_repeats(documents([(1, None), (2, "ab")])),
        [(1, 0, [], b""), (2, 2, [], b"ab")],
    )


def test_repeated_passages_matches_brute_force_without_shuffling_text(
    spark, small_dir, capsys
):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_corpus_rows(small_dir, "documents", "doc_id", "text"), 100
        )
    ]
    result_df = queries.repeated_passages(spark, small_dir)
    result_df.explain()
    assert set(
        re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
    ) == {"receiver"}
    assert_rows(result_df, expected)
