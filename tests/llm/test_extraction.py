"""Test main text extraction on synthetic pages in several layouts and on the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import extraction, queries
from reelkin.llm.markup import LINK_WORD, WORD
from reelkin.llm.tables import read_corpus_table
from tests.compare import assert_rows
from tests.llm.samples import CONFLICTING_COLUMNS, read_corpus_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_SENTENCE = "The tide came in over the flats and the boats that had lain on their sides all day stood up again"
ARTICLE_HTML = f"<h1>High water today</h1><p>{LONG_SENTENCE}.<p>Fish &amp; <b>chips</b>,\n caf&eacute;&#33; {LONG_SENTENCE}.</p><p>The end.</p>"
ARTICLE_TEXT = f"High water today\n{LONG_SENTENCE}.\nFish & chips, café! {LONG_SENTENCE}.\nThe end."
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>Some section</a></li>" * 6 + "</ul>"
AD_HTML = '<div class="ad-slot"><p>Buy two boats and get one free</p></div>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main><footer>{LONG_SENTENCE}",
    "named": f"<div id='topMenu'>{MENU_HTML}</div><div class='post'>{ARTICLE_HTML}</div><div class='cookie-notice'>{LONG_SENTENCE}</div>",
    "bare": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>Made by us</div>",
    "table": f"<TABLE><TR><TD>{MENU_HTML}</TD><TD>{ARTICLE_HTML}</TD></TR><TR><TD><a href=/>Home</a></TD></TR></TABLE>",
    "long comments": f"<article>{ARTICLE_HTML}<section id=comments>{f'<article><p>{LONG_SENTENCE}</article>' * 9}</section></article>",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section>{f'<div><p>{LONG_SENTENCE}</p></div>' * 9}</section>",
    "advert inside": f"<article>{ARTICLE_HTML.replace('<p>Fish', AD_HTML + '<form><input>Sign up</form><p>Fish')}</article>",
    "article header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "wrapped in a form": f"<body class=sidebar-left><form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "misnamed wrapper": f"<div class=nav-offset><main>{ARTICLE_HTML}</main></div><div class=replies>{LONG_SENTENCE * 9}</div>",
    "hidden parts": f"<title>T</title><script>a='<p>{LONG_SENTENCE}'</script><!-- <p>{LONG_SENTENCE} -->{ARTICLE_HTML}<p hidden>{LONG_SENTENCE}<style>",
}
LEAD = f"<article><h1>High water today</h1><p>{LONG_SENTENCE}.</p></article>"
BODY = f"<p>{LONG_SENTENCE}</p>" * 4
COMMENTS_HTML = f"<section>{f'<div><p>{LONG_SENTENCE}</p></div>' * 9}</section>"
SPLIT_BODIES = {
    "named": f"<div class=article-body>{BODY}</div>",
    "named, in wrapped paragraphs": f"<div itemprop=articleBody>{f'<div><p>{LONG_SENTENCE}</p></div>' * 4}</div>",
    "named, in parts": f"<div class=story__text><p>{LONG_SENTENCE}</p></div>{AD_HTML}"
    * 4,
    "unnamed": f"<div><div>{BODY}</div></div>",
    "unwrapped": BODY,
    "second article": f"<article>{BODY}</article>",
}


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return extraction.fit_weights(
        extraction.label_by_markup(read_corpus_table(spark, small_dir, "pages"))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(scores=st.lists(st.integers(-5, 5), max_size=25))
def test_best_region_is_maximum_subarray(scores):
    start, end = extraction.find_best_region(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == (name in (WORD, LINK_WORD)) and weight
        for (_, name), weight in weights.items()
    )
    assert (
        weights["plain", "li"] < weights["plain", "p"]
        and weights["plain", LINK_WORD] < weights["plain", WORD]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(weights, layout):
    assert extraction.extract_main_text(LAYOUTS[layout], weights) == ARTICLE_TEXT


@pytest.mark.parametrize("body", SPLIT_BODIES)
def test_keeps_body_outside_article_element(weights, body):
    for trailing_html in (
        "",
        MENU_HTML,
        COMMENTS_HTML,
        f"<article><h2>Next story</h2>{BODY}</article>",
    ):
        page = f"<div>{LEAD}{SPLIT_BODIES[body]}</div><div>{trailing_html}</div>"
        assert (
            extraction.extract_main_text(page, weights)
            == f"High water today\n{LONG_SENTENCE}." + f"\n{LONG_SENTENCE}" * 4
        )


def test_keeps_paragraphs_after_longer_article_element(weights):
    page = f"<article>{ARTICLE_HTML}{BODY}</article><div>{BODY}</div>{COMMENTS_HTML}"
    assert (
        extraction.extract_main_text(page, weights)
        == ARTICLE_TEXT + f"\n{LONG_SENTENCE}" * 8
    )


def test_split_article_body_is_not_labeled_as_boilerplate(table):
    pages_df = table(
        PAGE_SCHEMA,
        [
            (n, "u", LEAD + SPLIT_BODIES[body])
            for n, body in enumerate(("named", "unnamed"))
        ],
    )
    full_text = f"High water today\n{LONG_SENTENCE}." + f"\n{LONG_SENTENCE}" * 4
    assert_rows(
        extraction.label_by_markup(pages_df).select("text"), [(full_text,), (None,)]
    )


def test_training_labels_change_extracted_region(table, weights):
    page = f"<p>{LONG_SENTENCE}</p><ul><li>Salt</li><li>Rope</li></ul>"
    text = f"{LONG_SENTENCE}\nSalt\nRope"
    custom_weights = extraction.fit_weights(
        table(
            "html string, text string", [(page, text)] * 20 + [(None, ""), (page, None)]
        )
    )
    assert (
        extraction.extract_main_text(page, weights) == LONG_SENTENCE
        and extraction.extract_main_text(page, custom_weights) == text
    )


def test_handles_edge_case_pages(table, weights):
    # The malformed markup is synthetic test data.
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        *[(2, "u", "just 1 < 2 text", "just 1 < 2 text")] * 2,
        (3, "u", "</p></div><nav>menu</nav>", ""),
        (4, "u", "<p>cut <a href='x", "cut"),
        (5, "u", "<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        (
            6,
            "u",
            "<article>" + f"<p>{LONG_SENTENCE}" * 20_000,
            "\n".join([LONG_SENTENCE] * 20_000),
        ),
        (7, "u", "<p>a&#" + "9" * 5000 + ";b&#0000000065;" + "<a b='" * 50_000, "a�bA"),
    ]
    pages_df = table(PAGE_SCHEMA, [case[:3] for case in cases]).selectExpr(
        "*", "1 AS text", *CONFLICTING_COLUMNS
    )
    assert_rows(
        extraction.extract_page_texts(pages_df, weights),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_training_set_yields_usable_priors(table):
    priors = extraction.fit_weights(extraction.label_by_markup(table(PAGE_SCHEMA, [])))
    assert extraction.extract_page_texts(table(PAGE_SCHEMA, []), priors).isEmpty()
    assert extraction.extract_main_text(LAYOUTS["bare"], priors) == ARTICLE_TEXT


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_corpus_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, medium_dir), expected)
