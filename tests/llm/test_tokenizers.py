"""Test token counts and byte-level BPE against the tokenizers and tiktoken libraries."""

import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelkin.llm import bpe, queries, token_counts
from reelkin.llm.vocabulary import (
    SPLIT_PATTERN,
    BoundedCache,
    map_words,
    read_merges,
    read_ranks,
    get_tokenizer_path,
)
from tests.compare import assert_rows
from tests.llm.samples import read_corpus_rows

# Synthetic fragments that stress the split pattern: contractions, whitespace variants and special tokens.
FRAGMENTS = [
    *[" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "\0"],
    *[
        "'",
        "l",
        "ll",
        "re",
        "v",
        "e",
        "s",
        "a",
        "aa",
        "the",
        "é",
        "ß",
        "日",
        "😀",
        "1",
        "00",
        ".",
        "==",
        "-",
    ],
    *["<|endoftext|>", "<|"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    *[(3, "twice")] * 2,
    (4, "a" * 100_001),
    (5, "é  ü\n\n" * 30_000),
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def count_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(
        *read_merges(get_tokenizer_path(queries.TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def ranks_path():
    return get_tokenizer_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return bpe.TreeCodec(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def library_ids(ranks_path):
    return build_tiktoken_encoder(read_ranks(ranks_path))


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_prefix_counts_match_encoding_each_prefix(counter, count_tokens, text):
    steps = map_words(pa.array([text]), counter.steps)[0].as_py()
    assert token_counts.running_counts(steps).tolist() == [
        count_tokens(text[:end]) for end in range(len(text) + 1)
    ]


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == list(map(str.encode, texts))


def test_unicode_splitting_matches_reference_libraries(
    codec, counter, library_ids, count_tokens
):
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(
        f"a{char}'s " for char in assigned_chars[:12_000] + assigned_chars[12_000::23]
    )
    assert codec.encode(pa.array([text]))[0].as_py() == library_ids(text)
    assert token_counts.running_counts(counter.steps(text))[-1] == count_tokens(text)


@pytest.mark.parametrize("seed", range(5))
def test_join_is_associative_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    codec = bpe.TreeCodec(ranks)
    reference_encode = build_tiktoken_encoder(ranks)
    for _ in range(200):
        parts = [
            bytes(rng.choices(b"aabc", k=length))
            for length in (rng.randint(0, 20), 6, rng.randint(0, 20))
        ]
        a, b, c = map(codec.reduce, parts)
        assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
        assert [
            ranks[token] for token in codec.join(a, codec.join(b, c))
        ] == reference_encode(b"".join(parts).decode())


def test_token_counts_for_edge_case_rows(documents, count_tokens):
    counts_df = token_counts.compute_prefix_counts(
        documents(EDGE_CASE_ROWS), get_tokenizer_path(queries.TOKENIZER_FILE)
    )
    expected = [
        (doc_id, len((text or "").encode()), count_tokens(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_truncation_returns_longest_prefix_within_budget(documents, count_tokens):
    text = "They'll misunderstand  日本語\n\nand <|endoftext|> internationalization"
    budgets = [None, -1, *range(count_tokens(text) + 1)]
    docs_df = documents([(budget, text) for budget in budgets])
    counts_df = token_counts.compute_prefix_counts(
        docs_df, get_tokenizer_path(queries.TOKENIZER_FILE)
    )
    expected = [(None, text, count_tokens(text), False)]
    for budget in budgets[1:]:
        longest_prefix = max(
            text[:end]
            for end in range(len(text) + 1)
            if count_tokens(text[:end]) <= max(budget, 0)
        )
        expected.append(
            (
                budget,
                longest_prefix,
                count_tokens(longest_prefix),
                longest_prefix != text,
            )
        )
    assert_rows(
        token_counts.truncate_to_token_budget(counts_df, col("doc_id")), expected
    )


def test_edge_case_rows_round_trip(documents, ranks_path, library_ids):
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        bpe.decode(bpe.encode(documents(EDGE_CASE_ROWS), ranks_path), ranks_path),
        expected,
    )


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(table, ranks_path):
    ids_df = table("ids array<int>, decoded int", [(None, 0), ([64], 0)])
    assert_rows(bpe.decode(ids_df, ranks_path), [(None, b""), ([64], b"a")])
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe.decode(table("ids array<int>", [([1, None],)]), ranks_path).collect()


def test_empty_tables(documents, ranks_path):
    assert bpe.encode(documents([]), ranks_path, round_trip=True).isEmpty()
    assert token_counts.compute_prefix_counts(
        documents([]), get_tokenizer_path(queries.TOKENIZER_FILE)
    ).isEmpty()


def test_queries_match_reference_libraries_on_sample_corpus(
    spark, small_dir, count_tokens, library_ids
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (doc_id, text, library_ids(text))
        for doc_id, text in read_corpus_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        queries.document_token_counts(spark, small_dir),
        [
            (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 512)
            for doc_id, text, _ in docs
        ],
    )
    assert_rows(
        queries.token_round_trip(spark, small_dir),
        [
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
            for doc_id, text, ids in docs
        ],
    )


def test_read_merges_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(get_tokenizer_path("word_bpe_49k.json"))


def test_cache_size_stays_bounded():
    cache = BoundedCache(len, max_bytes=10_000)
    assert [cache["x" * size] for size in range(500)] == list(range(500)) and len(
        cache
    ) < 70
