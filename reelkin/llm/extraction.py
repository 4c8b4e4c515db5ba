"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Weights learned from labelled pages give words positive scores and tags negative scores, and a single linear scan finds
the contiguous region with the highest sum. The scan skips elements marked as boilerplate (the ``furniture`` zone),
such as an advert between two paragraphs.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from reelkin.llm.arrays import iter_slices
from reelkin.llm.documents import bounded_sample, text_or_empty, repartition_if_small
from reelkin.llm.markup import LINK_WORD, WORD, Token, block_texts, tokenize

TRAINING_PAGES = 2000

# Tags outside this set of common tags share one weight, which bounds the model size.
_KNOWN_TAGS = frozenset(
    "a article b blockquote body br code dd div dl dt em figure h1 h2 h3 h4 h5 h6 hr i img li main ol p pre section "
    "span strong table td th tr ul".split()
)
_ANY_TAG = "#tag"
# Prior probability that a token is content, as (word, tag) per zone. Applies when there is no labelled data.
_ZONE_PRIORS = {"article": (0.95, 0.5), "plain": (0.9, 0.3), "beside": (0.5, 0.1)}
# Minimum magnitude of any weight, and minimum weight of prose that may belong to the article.
_LEAST_WEIGHT, _LEAST_PROSE_WEIGHT = 0.0001, 0.1

Weights = Mapping[tuple[str, str], float]


def label_by_markup(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Automatically label a sample of up to ``max_pages`` pages, using their marked-up article content as ``text``.

    The label is null if a page has no marked article, or has unmarked prose that may be a continuation of it.
    """

    def extract_label(tokens: list[Token]) -> str | None:
        if any(token.zone == "plain" for token in tokens):
            return None
        return (
            "\n".join(
                block_texts(
                    [token for token in tokens if token.zone == "article"]
                ).values()
            )
            or None
        )

    @arrow_udf("string")
    def extract_label_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_label(tokenize(html.as_py())) for html in batch], pa.string()
        )

    sample = bounded_sample(
        pages.select("page_id", text_or_empty("html")), ["page_id"], max_pages
    )
    return sample.select("html", extract_label_udf("html").alias("text"))


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Learn a weight per zone and token from all rows of ``html`` and main ``text``, skipping rows with a null.

    A block is content if its text matches a line of ``text``. Each weight is the smoothed fraction of matching tokens
    that are content, minus 0.5, clamped to be positive for words and negative for tags. Each page is also counted as
    if it had no zone markup, to train the weights for unmarked pages. Empty input falls back to the priors.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.drop_null(), "html")
        ):
            for page in chunk.to_pylist():
                counts.update(_count_labelled_tokens(page["html"], page["text"]))
        if counts:
            columns = zip(*((*key, n) for key, n in counts.items()), strict=True)
            yield pa.record_batch(
                list(map(list, columns)), ["zone", "name", "is_content", "n"]
            )

    partial_counts = labelled_pages.select("html", "text").mapInArrow(
        count_tokens, "zone string, name string, is_content boolean, n long"
    )
    totals = (
        partial_counts.groupBy("zone", "name")
        .agg(expr("sum(if(is_content, n, 0))"), F.sum("n"))
        .collect()
    )
    feature_counts = {
        (zone, name): (n_content, n_total) for zone, name, n_content, n_total in totals
    }
    weights = {}

    def estimate_content_prob(zone: str, name: str, prior: float) -> float:
        n_content, n_total = feature_counts.get((zone, name), (0, 0))
        return (n_content + 2 * prior) / (n_total + 2)

    for zone, (word_prior, tag_prior) in _ZONE_PRIORS.items():
        for name in (WORD, LINK_WORD):
            min_weight = (
                _LEAST_PROSE_WEIGHT
                if name == WORD and zone != "beside"
                else _LEAST_WEIGHT
            )
            weights[zone, name] = max(
                estimate_content_prob(zone, name, word_prior) - 0.5, min_weight
            )
        for name in (*_KNOWN_TAGS, _ANY_TAG):
            weights[zone, name] = min(
                estimate_content_prob(zone, name, tag_prior) - 0.5, -_LEAST_WEIGHT
            )
    return weights


def extract_page_texts(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from the full ``html``, one line per block.

    Pages that are null, empty or have no visible words yield empty text. Ties go to the earliest region. Rows are
    processed independently: ids may be null or duplicated, and empty input returns an empty result. Extraction
    requires no shuffle.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), weights) for html in batch], pa.string()
        )

    html_df = repartition_if_small(
        pages.select("page_id", "url", text_or_empty("html"))
    )
    return html_df.select("page_id", "url", extract_text_udf("html").alias("text"))


def extract_main_text(html: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring region."""
    tokens = [token for token in tokenize(html) if token.zone != "furniture"]
    start, end = find_best_region(
        token.size * weights[token.zone, _get_feature_name(token)] for token in tokens
    )
    if start == end:
        return ""
    block_range = range(tokens[start].block, tokens[end - 1].block + 1)
    return "\n".join(
        block_texts([token for token in tokens if token.block in block_range]).values()
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range of the maximum-sum subarray (Kadane's algorithm); empty if no sum is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_region = (start, i + 1)
    return best_region


def _get_feature_name(token: Token) -> str:
    name = token.name.removeprefix("/")
    return name if token.text or name in _KNOWN_TAGS else _ANY_TAG


def _count_labelled_tokens(html: str, text: str) -> Counter:
    """Count tokens by zone, name and content label. Tags between the first and last content block count as content."""
    tokens = tokenize(html)
    lines = set(text.split("\n"))
    counts = Counter()
    blocks = block_texts([token for token in tokens if token.zone != "furniture"])
    content_blocks = {block for block, line in blocks.items() if line in lines}
    content_range = (
        range(min(content_blocks), max(content_blocks) + 2) if content_blocks else ()
    )
    for token in tokens:
        is_content = token.zone != "furniture" and token.block in (
            content_blocks if token.text else content_range
        )
        for zone in {"plain", token.zone} - {"furniture"}:
            counts[zone, _get_feature_name(token), is_content] += token.size
    return counts
