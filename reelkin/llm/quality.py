"""Perplexity-based quality filter, using a model trained on trusted text and a cutoff per language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, struct, when, xxhash64

from reelkin.llm.blocks import materialize_and_clean_up
from reelkin.llm.documents import identity, text_or_empty, texts, drop_rejected
from reelkin.llm.kneser_ney import ORDER, compute_perplexities, train
from reelkin.operators.skew import join_spread
from reelkin.sources.scratch import materialize

QUANTILE = 0.75
TOLERANCE = 1.25
SLACK_BITS = 256
MAX_REPETITION_RATIO = 0.5

# Quantiles are computed from a histogram over all texts, with this many bins per doubling of perplexity.
_STEPS_PER_BIT = 1024
# Slack is estimated per log2 length bucket, from at least this many held-out texts, so that this fraction passes.
_LENGTH_BUCKET_EXPR = "int(log2(n_bytes + 1.5))"
_NUM_LENGTH_BUCKETS = 32
_LEAST_TEXTS, _SPARED_SHARE = 20, 0.99


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``lang`` of documents with ``quality`` 1 in every label and no ``toxic`` 1."""
    trust_flags = labels.groupBy("doc_id").agg(
        expr("every(quality <=> 1 AND NOT toxic <=> 1) AS trusted")
    )
    return join_spread(
        texts(docs, "lang"),
        trust_flags.where("trusted").select("doc_id"),
        ["doc_id"],
        "semi",
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    max_slack_bits: float = SLACK_BITS,
    max_repetition_ratio: float = MAX_REPETITION_RATIO,
) -> DataFrame:
    """Score each document and flag whether it passes the quality filter.

    Returns ``identity``, ``doc_id``, ``lang``, ``perplexity``, ``echo_share``, ``language_cutoff``, ``cutoff`` and
    ``keep`` for each input row.

    The model is trained on every ``text`` of ``trusted``. ``language_cutoff`` is ``tolerance`` times the ``quantile``
    of the held-out perplexities of all distinct trusted texts of a ``lang``, so low-quality or duplicate rows in
    ``docs`` do not affect it. A language without trusted text falls back to :func:`select_typical_texts`. The
    per-document ``cutoff`` adds slack estimated from held-out texts of similar length, since one unusual name or number
    could otherwise get a short text rejected. The slack is capped at ``max_slack_bits``, which is also the fallback
    when a length or language has too little trusted text for an estimate.

    N-gram models assign low perplexity to a common word repeated many times, so a document is kept only if
    ``echo_share``, the fraction of its n-grams that repeat a recent one, is at most ``max_repetition_ratio``. Set that
    to 1 to filter on perplexity alone.

    Null and empty texts have null perplexity, are excluded from quantiles and are rejected. A null language forms its
    own group. Ties at the cutoff are kept, and duplicate rows count once and get the same result. Without trusted text
    all texts are equally likely and pass the cutoff, and an empty table gives an empty result.
    """
    held_out = compute_held_out_scores(trusted, order)
    scored = _score_documents(docs, trusted, order)
    fallback_scores = join_spread(
        scored, held_out.select("language").distinct(), ["language"], "anti"
    )

    def compute_cutoffs(
        reference_scores: DataFrame, has_trusted_text: bool
    ) -> DataFrame:
        cutoff = (col("perplexity") * tolerance).alias("language_cutoff")
        return compute_language_quantiles(reference_scores, quantile).select(
            "language", cutoff, lit(has_trusted_text).alias("is_vouched")
        )

    trusted_cutoffs = materialize(compute_cutoffs(held_out, True))
    cutoffs = trusted_cutoffs.unionByName(
        compute_cutoffs(
            select_typical_texts(fallback_scores, tolerance, max_repetition_ratio),
            False,
        )
    )
    slack_by_length = lit(
        estimate_slack_bits_by_length(
            join_spread(held_out, trusted_cutoffs, ["language"]), max_slack_bits
        )
    )
    slack_bits = when(
        col("is_vouched"), slack_by_length[expr(_LENGTH_BUCKET_EXPR)]
    ).otherwise(float(max_slack_bits))
    with_cutoffs = join_spread(scored, cutoffs, ["language"], "left").withColumn(
        "spare_bits", slack_bits
    )
    return with_cutoffs.selectExpr(
        *(
            "identity",
            "doc_id",
            "language.lang",
            "perplexity",
            "echo_share",
            "language_cutoff",
        ),
        "language_cutoff * pow(2, spare_bits / (n_bytes + 1)) AS cutoff",
        f"coalesce(perplexity <= cutoff AND echo_share <= double({max_repetition_ratio:f}), false) AS keep",
    )


def compute_held_out_scores(trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """Return ``language``, ``n_bytes`` and held-out ``perplexity`` for each distinct trusted text.

    Uses two-fold cross-validation. Folds are assigned by text hash, so duplicates fall into the same fold.
    """
    is_even = xxhash64(text_or_empty()) % 2 == 0
    even_fold = trusted.where(is_even)
    odd_fold = trusted.where(~is_even)
    return _deduplicate_texts(
        _score_documents(even_fold, odd_fold, order).unionByName(
            _score_documents(odd_fold, even_fold, order)
        )
    )


def select_typical_texts(
    scored: DataFrame, tolerance: float, max_repetition_ratio: float
) -> DataFrame:
    """Return distinct, non-repetitive texts with perplexity at most ``tolerance`` times their language's median.

    These are a proxy for trusted texts as long as fewer than half of the distinct texts are low quality.
    """
    distinct = _deduplicate_texts(
        scored.where(col("echo_share") <= max_repetition_ratio)
    )
    with_median = join_spread(
        distinct,
        compute_language_quantiles(distinct, 0.5).toDF("language", "median"),
        ["language"],
    )
    return with_median.where(col("perplexity") <= col("median") * tolerance).drop(
        "median"
    )


def estimate_slack_bits_by_length(
    held_out: DataFrame, max_slack_bits: float
) -> list[float]:
    """Estimate, per log2 length bucket, the bits above ``language_cutoff`` that let nearly all held-out texts pass.

    A rare word in a short text could also occur in a longer one, so each estimate is the maximum over that bucket and
    all shorter ones. A sparse bucket is combined with its two neighbours, and falls back to ``max_slack_bits`` if the
    sample is still too small.
    """
    excess_bits = f"least(greatest(ceil(log2(perplexity / language_cutoff) * (n_bytes + 1)), 0), double({max_slack_bits:f}))"
    excess_quantile = expr(
        f"percentile_disc({_SPARED_SHARE}) WITHIN GROUP (ORDER BY {excess_bits})"
    )
    counts = [0] * _NUM_LENGTH_BUCKETS
    bits = [0.0] * _NUM_LENGTH_BUCKETS
    for bucket, count, required_bits in (
        held_out.groupBy(expr(_LENGTH_BUCKET_EXPR))
        .agg(F.count("*"), excess_quantile)
        .collect()
    ):
        counts[bucket], bits[bucket] = count, required_bits

    def estimate_slack(bucket: int) -> float:
        for radius in (0, 1):
            if (
                sum(counts[max(bucket - radius, 0) : bucket + radius + 1])
                >= _LEAST_TEXTS
            ):
                return max(bits[: bucket + radius + 1])
        return float(max_slack_bits)

    return [estimate_slack(bucket) for bucket in range(_NUM_LENGTH_BUCKETS)]


def compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the given ``perplexity`` quantile for each ``language``, rounded up by less than 0.1%."""
    quantile_bin = f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY floor(log2(perplexity) * {_STEPS_PER_BIT}) + 1)"
    return scored.groupBy("language").agg(
        expr(f"pow(2, {quantile_bin} / {_STEPS_PER_BIT}) AS perplexity")
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, **options: float
) -> DataFrame:
    """Drop rows rejected by :func:`classify_quality`, matching on id and text and preserving all columns."""
    return drop_rejected(
        docs, classify_quality(docs, trusted, **options).where("NOT keep")
    )


def _score_documents(docs: DataFrame, trusted: DataFrame, order: int) -> DataFrame:
    rows = texts(
        docs,
        identity(),
        struct("lang").alias("language"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    scored = materialize_and_clean_up(
        docs.sparkSession, lambda: compute_perplexities(rows, train(trusted, order))
    )
    return scored.withColumn("perplexity", expr("if(n_bytes > 0, perplexity, NULL)"))


def _deduplicate_texts(scored: DataFrame) -> DataFrame:
    grouped_by_text = scored.where("n_bytes > 0").groupBy(
        "language", "n_bytes", "identity.text_hash"
    )
    return materialize(
        grouped_by_text.agg(F.min("perplexity").alias("perplexity")).drop("text_hash")
    )
