"""An interpolated modified Kneser-Ney byte n-gram model (Chen and Goodman, 1998), stored and evaluated as DataFrames.

The alphabet is the UTF-8 bytes plus a boundary symbol that pads the start of a text and marks its end, so one model
covers all languages and scripts with no out-of-vocabulary symbols. Each n-gram is packed into an integer with nine bits
per symbol and the predicted symbol last: a right shift gives its context, and a bit mask gives its lower-order suffix.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
)

from reelkin.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    iter_slices,
    flatten_text_bytes,
)
from reelkin.llm.blocks import get_block_id, write_blocks
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize

ORDER = 5
ALPHABET_SIZE = 257
# Lookback window, in symbols, for detecting repeated n-grams: a few words, but less than a line.
REPETITION_WINDOW = 32

_BOUNDARY_SYMBOL = 256
_BITS_PER_SYMBOL = 9
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SLICE_BYTES = 1 << 20
_MAX_PENDING_NGRAMS = 2_000_000
# Byte n-grams are highly repetitive, so larger blocks add few distinct n-grams to look up.
_BLOCK_SCALE = 8


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model whose ``table`` holds next-symbol ``shares`` per n-gram ``length`` and observed ``context``.

    P(symbol | context) = ``shares[symbol]`` (the discounted probability) + ``backoff`` * P(symbol | shorter context).
    """

    table: DataFrame
    order: int

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the base-2 ``log_probability`` of each distinct ``gram`` of the model's order.

        Joins all distinct suffixes to the model table on their context, then joins each order to the next lower one.
        The number of rows per join key is bounded by the alphabet size.
        """
        suffixes = (
            _explode_ngram_lengths(ngrams, self.order)
            .select("length", _ngram_suffix("length").alias("gram"))
            .distinct()
        )
        with_context = suffixes.withColumn("context", _ngram_context())
        joined = with_context.join(
            self.table.hint("merge"), ["length", "context"], "left"
        )
        discounted_prob = coalesce(
            try_element_at("shares", _ngram_suffix(1)), lit(0)
        ).alias("share")
        terms = materialize(
            joined.select(
                "length",
                "gram",
                discounted_prob,
                expr("coalesce(backoff, 1) AS backoff"),
            )
        )
        probs = terms.where("length = 1").selectExpr(
            "gram", f"share + backoff / {ALPHABET_SIZE} AS chance"
        )
        for length in range(2, self.order + 1):
            # Unigrams and bigrams are small enough to broadcast: at most 257^2 rows.
            lower_order = probs.toDF("shorter", "chance").hint(
                "broadcast" if length <= 3 else "merge"
            )
            current = terms.where(col("length") == length).withColumn(
                "shorter", _ngram_suffix(length - 1)
            )
            probs = current.join(lower_order, "shorter").selectExpr(
                "gram", "share + backoff * chance AS chance"
            )
        return probs.select("gram", log2("chance").alias("log_probability"))


def train(reference_docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train on all n-grams in ``text``, skipping null and empty texts. An empty corpus gives a uniform model."""
    if not 1 <= order <= 63 // _BITS_PER_SYMBOL:
        raise ValueError(f"the order must be between 1 and {63 // _BITS_PER_SYMBOL}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for rows in (
            rows
            for batch in batches
            for rows in iter_slices(batch, "text", _SLICE_BYTES)
        ):
            ngrams, counts = np.unique(
                extract_ngrams(rows["text"], order)[0], return_counts=True
            )
            pending.append(pa.table({"gram": ngrams, "n": counts}))
            if sum(map(len, pending)) > _MAX_PENDING_NGRAMS:
                yield from _merge_ngram_counts(pending)
                pending = []
        yield from _merge_ngram_counts(pending)

    partial_counts = (
        reference_docs.select("text")
        .where("text <> ''")
        .mapInArrow(count_ngrams, "gram long, n long")
    )
    counts = materialize(
        _compute_adjusted_counts(
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), order
        )
    )
    counts_of_counts = counts.where("n <= 4").groupBy("length", "n").count().collect()
    discounts = [
        estimate_discounts(
            {n: freq for size, n, freq in counts_of_counts if size == length}
        )
        for length in range(1, order + 1)
    ]
    discount = array(*(lit(list(values)) for values in discounts))[col("length") - 1][
        expr("int(least(n, 3)) - 1")
    ]
    discounted = map_from_entries(
        collect_list(struct(_ngram_suffix(1), col("n") - discount))
    )
    by_context = counts.groupBy("length", _ngram_context().alias("context"))
    table = by_context.agg(
        discounted.alias("kept"),
        F.sum(discount).alias("taken"),
        F.sum("n").alias("total"),
    ).selectExpr(
        "length",
        "context",
        "transform_values(kept, (symbol, n) -> n / total) AS shares",
        "taken / total AS backoff",
    )
    return LanguageModel(materialize(table), order)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    freqs = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return _FALLBACK_DISCOUNTS
    ratio = freqs[1] / (freqs[1] + 2 * freqs[2])
    estimates = tuple(
        count - (count + 1) * ratio * freqs[count + 1] / freqs[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def compute_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text``, which must not be null, with its per-symbol ``perplexity`` and its ``echo_share``.

    Other columns are preserved. ``echo_share`` is the fraction of n-grams already seen within the repetition window.
    Each text block looks up each of its distinct n-grams once. Neither the model nor the text is collected to one node.
    """
    order = model.order
    columns = docs.drop("text").columns
    blocks = write_blocks(docs, _BLOCK_SCALE)

    def build_requests(rows: pa.Table) -> pa.Table:
        distinct = [
            pc.unique(extract_ngrams(chunk["text"], order)[0])
            for chunk in iter_slices(rows, "text", _SLICE_BYTES)
        ]
        ngrams = pc.unique(pa.chunked_array(distinct)).sort()
        return pa.table(
            {"receiver": np.full(len(ngrams), get_block_id(rows)), "gram": ngrams}
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        log_probs = responses["log_probability"].to_numpy()
        cross_entropies = []
        repeat_ratios = []
        for chunk in iter_slices(rows, "text", 2 * _SLICE_BYTES):
            ngrams, sizes = extract_ngrams(chunk["text"], order)
            indices = pc.index_in(ngrams, responses["gram"]).to_numpy()
            cross_entropies.append(-_segment_means(log_probs[indices], sizes))
            repeat_ratios.append(
                _segment_means(
                    _is_recent_repeat(
                        sizes_to_segment_ids(sizes) * len(log_probs) + indices
                    ),
                    sizes,
                )
            )
        scores = {
            "perplexity": 2 ** np.concatenate(cross_entropies),
            "echo_share": np.concatenate(repeat_ratios),
        }
        return pa.table({name: rows[name] for name in columns} | scores)

    requests = materialize(blocks.send(build_requests, "receiver long, gram long"))
    ngram_log_probs = model.log_probabilities(requests.select("gram").distinct())
    responses = join_spread(
        requests, ngram_log_probs.selectExpr("gram", "float(log_probability)"), ["gram"]
    )
    output_template = blocks.rows.selectExpr(
        *columns, "double(NULL) AS perplexity", "double(NULL) AS echo_share"
    )
    return blocks.receive(responses, score_block, output_template.schema)


def extract_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte and end-of-text boundary, and the n-gram count per text."""
    data, offsets = flatten_text_bytes(texts)
    symbols = np.insert(
        data.astype(np.uint16), np.repeat(offsets, order), _BOUNDARY_SYMBOL
    )
    ngrams = symbols[:-order].astype(np.int64)
    for shift in range(1, order):
        ngrams <<= _BITS_PER_SYMBOL
        ngrams |= symbols[shift : shift - order]
    sizes = np.diff(offsets) + 1
    return (
        np.append(ngrams, _BOUNDARY_SYMBOL)[
            concat_ranges(offsets[:-1] + order * np.arange(len(sizes)) + 1, sizes)
        ],
        sizes,
    )


def _is_recent_repeat(keys: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(keys), bool)
    for lag in range(1, REPETITION_WINDOW + 1):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat


def _segment_means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(values, sizes_to_offsets(sizes)[:-1], dtype=np.float64) / sizes
    )


def _merge_ngram_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    sums = (
        pa.concat_tables(counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns(["gram", "n"]).to_batches()


def _compute_adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Compute ``n`` per ``length`` and ``gram``. Lower orders use continuation counts (distinct preceding symbols).

    Only the boundary symbol can precede an n-gram at the start of a text, so those n-grams keep their raw counts.
    """
    extended = _explode_ngram_lengths(raw_counts, order).groupBy(
        "length", _ngram_suffix(f"least(length + 1, {order})").alias("gram")
    )
    ngrams = extended.agg(F.sum("n").alias("n")).withColumn(
        "gram", _ngram_suffix("length")
    )
    is_text_start = f"length > 1 AND shiftright(gram, {_BITS_PER_SYMBOL} * (length - 1)) = {_BOUNDARY_SYMBOL}"
    return ngrams.groupBy("length", "gram").agg(
        expr(f"sum(if(length = {order} OR {is_text_start}, n, 1)) AS n")
    )


def _explode_ngram_lengths(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.withColumn("length", explode(lit(list(range(1, order + 1)))))


def _ngram_suffix(length: int | str) -> Column:
    return expr(f"gram & ~shiftleft(-1L, {_BITS_PER_SYMBOL} * {length})")


def _ngram_context() -> Column:
    return shiftright("gram", _BITS_PER_SYMBOL)
