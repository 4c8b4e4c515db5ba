"""Test the Kneser-Ney model against a reference implementation and the quality filter against held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from reelkin.llm import kneser_ney, quality
from reelkin.llm.tables import read_corpus_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import generate_text

BOUNDARY_SYMBOL = 256


def extract_ngrams(text, order):
    symbols = [BOUNDARY_SYMBOL] * (order - 1) + list(text.encode()) + [BOUNDARY_SYMBOL]
    return [tuple(symbols[i : i + order]) for i in range(len(symbols) - order + 1)]


def echo_share(ngrams):
    return sum(
        ngram in ngrams[max(i - kneser_ney.REPETITION_WINDOW, 0) : i]
        for i, ngram in enumerate(ngrams)
    ) / len(ngrams)


def build_reference_model(texts, order):
    """Return a count-based function giving the conditional probability of an n-gram's last symbol."""
    raw_counts = {
        n: Counter(
            ngram[-n:] for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(1, order + 1)
    }
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length, counts in raw_counts.items():
        continuation_counts = Counter(
            ngram[1:] for ngram in raw_counts.get(length + 1, ())
        )
        unadjusted_ngrams = {
            ngram
            for ngram in counts
            if length == order or (length > 1 and ngram[0] == BOUNDARY_SYMBOL)
        }
        adjusted_counts = {
            ngram: (
                counts[ngram]
                if ngram in unadjusted_ngrams
                else continuation_counts[ngram]
            )
            for ngram in counts
        }
        discounts[length] = (
            0,
            *kneser_ney.estimate_discounts(Counter(adjusted_counts.values())),
        )
        for ngram, count in adjusted_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / 257
        if not (symbol_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        symbol_discounts = {
            symbol: discounts[len(ngram)][min(count, 3)]
            for symbol, count in symbol_counts.items()
        }
        discounted_count = symbol_counts.get(ngram[-1], 0) - symbol_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(symbol_discounts.values()) * probability(ngram[1:])
        ) / sum(symbol_counts.values())

    return probability


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(
        {1: 100, 2: 50, 3: 30, 4: 15}
    ) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        kneser_ney.estimate_discounts({1: 3})
        == kneser_ney.estimate_discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [1, 4])
def test_perplexities_match_reference_model(table, tiny_blocks, order):
    rng = random.Random(0)
    trusted = [generate_text(rng, 30) for _ in range(20)] + ["é🎬", "a"]
    texts = [
        *(generate_text(rng, 150) for _ in range(60)),
        *trusted,
        "",
        "\0unseen ÿ",
        "é🎬" * 5000,
    ]
    probability = build_reference_model(trusted, order)
    model = kneser_ney.train(
        table("text string", list(zip([*trusted, None, ""]))), order
    )
    scored_df = kneser_ney.compute_perplexities(
        table("doc_id long, text string", list(enumerate(texts))), model
    )
    actual = {doc_id: scores for doc_id, *scores in collect_sorted_rows(scored_df)}
    for doc_id, text in enumerate(texts):
        ngram_counts = Counter(extract_ngrams(text, order))
        cross_entropy = (
            -sum(
                count * math.log2(probability(ngram))
                for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )
        assert actual[doc_id] == pytest.approx(
            [2**cross_entropy, echo_share(extract_ngrams(text, order))], rel=1e-5
        )


def test_probabilities_sum_to_one_per_context(spark, table):
    model = kneser_ney.train(
        table("text string", [(generate_text(random.Random(1), 500),)]), order=3
    )
    contexts = [
        first << 9 | second
        for first, second in (
            b"th",
            b"e ",
            b"zh",
            b"zz",
            (BOUNDARY_SYMBOL, BOUNDARY_SYMBOL),
        )
    ]
    ngrams_df = table(
        "gram long",
        [(context << 9 | symbol,) for context in contexts for symbol in range(257)],
    )
    sums_df = (
        model.log_probabilities(ngrams_df)
        .groupBy(shiftright("gram", 9))
        .agg(expr("sum(pow(2, log_probability))"))
    )
    assert_rows(sums_df, [(context, 1.0) for context in contexts])


def test_applies_per_language_cutoffs_and_handles_edge_cases(documents):
    rng = random.Random(2)
    # Uppercase text represents low-quality text in English and normal text in a separate language.
    clean = [(n, generate_text(rng, 80)) for n in range(30)]
    non_english = [
        (n, generate_text(rng, 80).upper(), lang)
        for n in range(30, 36)
        for lang in ("xx", None)
    ]
    expected = [
        *clean,
        clean[0],
        *non_english,
        (None, generate_text(rng, 80)),
        (50, generate_text(rng, 100_000)),
        (51, "ta 42"),
    ]
    low_quality = [
        (40, generate_text(rng, 80).upper()),
        (None, "#!?" * 50),
        (0, "@" * 199),
        (41, ""),
        (42, None, "zz"),
    ]
    result_df = quality.drop_low_quality(
        documents(expected + low_quality), documents(clean[:20])
    )
    assert_rows(result_df, collect_sorted_rows(documents(expected)))


def test_rejects_repeated_words_despite_low_perplexity(documents):
    rng = random.Random(3)
    clean = [(n, generate_text(rng, 80)) for n in range(20)]
    # The repeated words are synthetic test data. Repeating whole lines, as in a refrain, counts as normal text.
    repeated_lines = (20, f"{generate_text(rng, 12)}\n" * 6)
    repeated_words = (21, f"{generate_text(rng, 5)}\n{'the ' * 40}\n{'sen ' * 40}")
    result_df = quality.classify_quality(
        documents([*clean, repeated_lines, repeated_words]), documents(clean)
    )
    assert_rows(
        result_df.where("NOT keep").selectExpr("doc_id", "perplexity <= cutoff"),
        [(21, True)],
    )


@pytest.mark.parametrize("junk_texts", [1, 20], ids=["copies", "source"])
def test_cutoff_is_robust_to_one_third_low_quality_rows(documents, junk_texts):
    rng = random.Random(4)
    # The fully and partly uppercase texts are synthetic low-quality data. Language xx has no trusted text.
    clean = [generate_text(rng, 80) for _ in range(39)]
    uppercase = [generate_text(rng, 80).upper() for _ in range(junk_texts)]
    texts = [
        *clean,
        f"{generate_text(rng, 60)} {generate_text(rng, 20).upper()}",
        *uppercase * (20 // junk_texts),
    ]
    docs_df = documents(
        [(n, text, lang) for lang in ("en", "xx") for n, text in enumerate(texts)]
    )
    result_df = quality.classify_quality(
        docs_df, docs_df.where("doc_id < 20 AND lang = 'en'"), order=3
    )
    assert_rows(
        result_df.where("keep").select("doc_id", "lang"),
        [(n, lang) for lang in ("en", "xx") for n in range(39)],
    )


def test_scores_each_distinct_trusted_text_once_without_leakage(documents):
    # No two distinct texts share a letter, so only a model trained on a text can predict it.
    trusted_df = documents(
        list(enumerate([letter * 50 for letter in "abcdefgh" + "a" * 20] + ["", None]))
    )
    scores = collect_sorted_rows(
        quality.compute_held_out_scores(trusted_df, order=2).select("perplexity")
    )
    assert len(scores) == 8 and min(scores)[0] > 200


def test_short_text_cutoff_is_calibrated_on_clean_texts_of_similar_length(documents):
    rng = random.Random(5)
    clean = list(
        enumerate(
            generate_text(rng, n_words) for n_words in (3, 4, 8, 80) for _ in range(40)
        )
    )
    with_years = [
        (200 + n, f"{generate_text(rng, 7)} {year}")
        for n, year in enumerate((1984, 2037, 1655, 1290, 471))
    ]
    # The short low-quality texts are synthetic test data.
    low_quality = [
        (300, "Taka*** dorli.###"),
        (301, "SENMO. | Xq#zz | THE$$$ vendor. |"),
    ]
    result_df = quality.classify_quality(
        documents(clean + with_years + low_quality),
        documents(clean + with_years[:-1]),
        order=3,
    )
    assert_rows(
        result_df.where("NOT keep").selectExpr("doc_id", "echo_share < 0.5"),
        [(300, True), (301, True)],
    )
    assert_rows(
        result_df.where("doc_id = 204").selectExpr(
            "perplexity > language_cutoff", "keep"
        ),
        [(True, True)],
    )


def test_language_quantiles_are_tight_upper_bounds(table):
    rows = (
        [("a", float(n)) for n in range(1, 101)] + [("b", 7.0)] * 3 + [("b", None)] * 9
    )
    quantiles = dict(
        collect_sorted_rows(
            quality.compute_language_quantiles(
                table("language string, perplexity double", rows), 0.9
            )
        )
    )
    assert (
        quantiles == pytest.approx({"a": 90, "b": 7}, rel=1e-3)
        and quantiles["a"] >= 90
        and quantiles["b"] >= 7
    )


def test_trusts_documents_only_when_all_labels_are_good(documents, table):
    labels = [
        *[(0, 1, 0)] * 2,
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 0),
    ]
    docs_df = documents([(doc_id, "text") for doc_id in [None, *range(7)]])
    trusted_df = quality.select_trusted_documents(
        docs_df, table("doc_id long, quality int, toxic int", labels)
    )
    assert_rows(trusted_df.select("doc_id"), [(0,), (1,)])


def test_handles_empty_training_set_or_input(documents):
    result_df = quality.classify_quality(
        documents([(1, "abc"), (2, "###")]), documents([]), order=2
    )
    assert_rows(result_df.select(F.round("perplexity"), "keep"), [(257.0, True)] * 2)
    assert quality.classify_quality(
        documents([]), documents([(1, "abc")]), order=2
    ).isEmpty()


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.classify_quality(
        docs_df,
        quality.select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")),
    )
    held_out_df = predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_sorted_rows(held_out_df.groupBy("quality").agg(expr("avg(int(keep))")))
    )
    assert keep_rates[1] == 1 and keep_rates[0] <= 0.03
