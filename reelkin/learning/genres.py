"""Predict a document's primary genre from its plot, so that documents without genres can get a genre token."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    log,
    log1p,
    right,
    size,
    struct,
    when,
)

from reelkin.functions.tokens import first_n_strings, normalize_alnum, words
from reelkin.operators.skew import (
    fan_out,
    join_spread,
    join_tiled,
    materialize_if_large,
)
from reelkin.sources.scratch import materialize

HOLDOUT_SUFFIXES = ("0", "1", "2")

# Sum log-likelihood terms in fixed point, so that identical plots score the same regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000


def build_labeled_plots(docs: DataFrame) -> DataFrame:
    """For each document with a plot, return its ``words``, first valid genre as ``label``, and ``data_split``."""
    label = get(first_n_strings(normalize_alnum("genres"), 1), 0).alias("label")
    is_holdout = right("doc_oid", lit(1)).isin(*HOLDOUT_SUFFIXES)
    split = (
        when(col("label").isNull(), "unlabeled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    plots = fan_out(
        docs.where("plot <> ''").select("doc_oid", label, "plot"), "doc_oid"
    )
    return plots.select(
        "doc_oid", "label", split.alias("data_split"), words("plot").alias("words")
    )


def predict_genres(docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return a ``predicted`` genre per row of :func:`build_labeled_plots`, using naive Bayes fit on ``train`` only.

    The model is a table of counts by label and word, so it scales to any number of either. Each plot is joined to it
    and scored for every label it shares a word with. Plots with no known words fall back to the most frequent label.
    """
    plots = materialize(build_labeled_plots(docs))
    train_plots = plots.where("data_split = 'train'")
    label_word_counts = materialize(
        train_plots.selectExpr("label", "explode(words) AS word")
        .groupBy("label", "word")
        .count()
    )
    label_stats = materialize(
        train_plots.groupBy("label").agg(
            count("*").alias("plots"), F.sum(size("words")).alias("n")
        )
    )
    vocabulary = materialize(label_word_counts.select("word").distinct())
    majority_label = label_stats.agg(expr("min(struct(-plots, label)).label")).first()[
        0
    ]

    term_counts = (
        fan_out(plots, "doc_oid")
        .selectExpr("doc_oid", "explode(words) AS word")
        .groupBy("doc_oid", "word")
        .count()
    )
    in_vocab_counts = join_spread(
        term_counts, vocabulary, ["word"], "left_semi"
    ).selectExpr(
        "doc_oid",
        "word",
        "count AS uses",
        "sum(count) OVER (PARTITION BY doc_oid) AS length",
    )
    # All words unseen for a label have the same smoothed probability; observed words add a gain to that baseline.
    word_gains = label_word_counts.select(
        "label",
        "word",
        (log1p(col("count") / smoothing) * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("gain"),
    )
    grouped_matches = join_tiled(
        materialize(in_vocab_counts), materialize(word_gains), ["word"]
    ).groupBy("doc_oid", "length", "label")
    total_gains = materialize_if_large(
        grouped_matches.agg(
            (F.sum(col("uses") * col("gain")) / _FIXED_POINT_SCALE).alias("evidence")
        )
    )
    baseline_score = log("plots") - col("length") * log(
        col("n") / smoothing + vocabulary.count()
    )
    best_label = F.min(struct(-(baseline_score + col("evidence")), "label"))[
        "label"
    ].alias("predicted")
    predictions = (
        join_spread(total_gains, label_stats, ["label"])
        .groupBy("doc_oid")
        .agg(best_label)
    )
    return plots.join(predictions, "doc_oid", "left").select(
        "doc_oid",
        "label",
        "data_split",
        coalesce("predicted", lit(majority_label)).alias("predicted"),
    )
