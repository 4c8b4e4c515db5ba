"""Test the Jaccard similarity join against a brute-force comparison of all shingle set pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import jaccard, queries
from reelkin.llm.shingles import exact_shingles, shingle_sets
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    replace_random_words,
    generate_text,
    shingles,
    run_duckdb_query,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def brute_force_similar_pairs(rows, threshold):
    doc_shingles = [
        (doc_id, shingle_set)
        for doc_id, text in rows
        if (shingle_set := shingles(text))
    ]
    pairs = (
        (i, j, Fraction(len(a & b), len(a | b)))
        for (i, a), (j, b) in combinations(doc_shingles, 2)
    )
    return {
        frozenset((i, j)): float(similarity)
        for i, j, similarity in pairs
        if similarity >= Fraction(str(threshold))
    }


def components(rows, threshold):
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for i, j in brute_force_similar_pairs(rows, threshold):
        groups.update(dict.fromkeys(groups[i] | groups[j], groups[i] | groups[j]))
    return [
        (doc_id, len(shingles(text)), min(groups[doc_id]), len(groups[doc_id]))
        for doc_id, text in rows
    ]


def generate_corpus(seed):
    """Generate duplicates, near duplicates around the threshold, a similarity chain, a shared passage and tiny texts."""
    rng = random.Random(seed)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    words = generate_text(rng, 400).split()
    texts = (
        [base] * 10
        + [base.upper().replace(" ", "\t\n")]
        + [replace_random_words(rng, base, 1 + n % 4) for n in range(30)]
    )
    texts += [
        " ".join(words[start : start + 94]) for start in (*range(0, 200, 10), 201, 211)
    ]
    texts += [f"{passage} {generate_text(rng, size)}" for size in range(1, 40, 2)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(40)]
    texts += [None, "", " \n", " \n", "É a", "é a", "é A", "a\xa0b"]
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts, strict=True))


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.text("aAzZ@[`{é \t\r\x0b\x0e\x08\0", max_size=40)
        | st.text("ab ", max_size=200),
        min_size=1,
    )
)
def test_hashes_map_one_to_one_to_shingles(texts):
    hashed = shingle_sets(pa.table({"text": texts}), 5)
    exact = list(map(shingles, texts))
    assert [
        {tuple(map(bytes.decode, words)) for words in exact_shingles(text, 5)}
        for text in texts
    ] == exact
    assert [len(np.intersect1d(a, b)) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@HYPOTHESIS_SETTINGS
@given(
    sets=st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=2),
    tenths=st.integers(1, 10),
)
def test_suffix_filter_has_no_false_negatives(sets, tenths):
    left, right = (np.array(sorted(values), np.uint64) for values in sets)
    similarity = Fraction(len(sets[0] & sets[1]), len(sets[0] | sets[1]))
    threshold = Fraction(tenths, 10)
    actual = jaccard.similarity(left, right, len(left) + len(right), threshold)
    assert actual == (float(similarity) if similarity >= threshold else None)


@pytest.mark.parametrize(
    ("threshold", "limits"), [(0.8, "spark"), (0.6, "tiny_blocks")]
)
def test_connected_components_match_brute_force(request, documents, threshold, limits):
    request.getfixturevalue(limits)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(generate_corpus(0)), threshold
    )
    assert_rows(
        groups_df.drop("identity", "is_first"),
        components(generate_corpus(0), threshold),
    )


def test_links_are_complete_and_unique(documents):
    join = jaccard.prepare_join(documents(generate_corpus(1)))
    members = collect_sorted_rows(join.documents.select("node", "doc_id").dropna())
    links = collect_sorted_rows(join.links())
    node_similarities = {frozenset(link[:2]): link[2] for link in links} | {
        frozenset([node]): 1.0 for node, _ in members
    }
    actual = {
        frozenset((i, j)): node_similarities.get(frozenset((a, b)))
        for (a, i), (b, j) in combinations(members, 2)
    }
    assert {
        pair: similarity for pair, similarity in actual.items() if similarity
    } == brute_force_similar_pairs(generate_corpus(1), 0.8)
    assert len(links) == len({frozenset(link[:2]) for link in links})


def test_counts_links_per_document(documents):
    degrees = Counter(
        doc_id
        for pair in brute_force_similar_pairs(generate_corpus(4), 0.8)
        for doc_id in pair
    )
    counts_df = jaccard.prepare_join(documents(generate_corpus(4))).link_counts()
    assert_rows(
        counts_df.drop("identity"),
        [(doc_id, degrees[doc_id]) for doc_id, _ in generate_corpus(4)],
    )


def test_large_near_duplicate_group_needs_few_verifications(documents, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = jaccard.SimilarityJoin._verify

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard.SimilarityJoin, "_verify", count_and_verify)
    base = generate_text(rng, 200)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(
            [(n, replace_random_words(rng, base, 1 + n % 3)) for n in range(1500)]
        )
    )
    assert_rows(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 5 * 1500


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents):
    rng = random.Random(3)
    long_text = generate_text(rng, 60_000)
    first = generate_text(rng, 50)
    second = generate_text(rng, 50)
    third = generate_text(rng, 50)
    expected = [
        (1, long_text),
        (3, first),
        (3, second),
        (None, third),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (2, replace_random_words(rng, long_text, 20)),
        (3, first),
        (None, first),
        (4, second),
        (None, third),
    ]
    assert_rows(
        jaccard.drop_near_duplicates(documents(duplicates + expected)),
        collect_sorted_rows(documents(expected)),
    )


def test_handles_empty_input(documents):
    assert jaccard.find_near_duplicate_groups(documents([])).isEmpty()


def test_matches_duckdb_on_sample_corpus(spark, medium_dir):
    expected = run_duckdb_query(queries.NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir)
    assert_rows(queries.near_duplicate_components(spark, medium_dir), expected)
