"""Learn how strongly each field's token overlap predicts that two titles co-occur in a basket."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit, struct

from reelkin.functions.tokens import hash_tokens, normalize_spaces, token_score
from reelkin.operators.bags import FILM_FIELDS
from reelkin.operators.baskets import generate_seed_pairs
from reelkin.operators.pair_store import PAIR_KEY, normalize_pair_order
from reelkin.operators.relational import dedup_by_key
from reelkin.operators.skew import join_spread, join_tiled, materialize_if_large
from reelkin.sources.files import create_small_dataframe
from reelkin.sources.scratch import materialize

FEATURES = (*FILM_FIELDS, "intercept")

# Enumerate all pairs for baskets up to this size. Larger baskets are only checked against the stored pairs.
SMALL_BASKET_THRESHOLD = 8


def fit_field_weights(
    film_fields: DataFrame,
    pairs: DataFrame,
    baskets: DataFrame,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of basket co-occurrence on the per-field scores of stored pairs.

    ``film_fields`` is the output of ``film_names``; titles are deduplicated by keeping the lowest key. One aggregation
    builds the 5 x 5 normal equations. The result has columns ``feature``, ``weight`` and ``n_examples``.
    """
    films = dedup_by_key(film_fields, ["title"], "key")
    films = materialize(
        films.select(
            "title",
            struct(
                *(hash_tokens(normalize_spaces(f)).alias(f) for f in FILM_FIELDS)
            ).alias("film"),
        )
    )
    stored_pairs = materialize(
        normalize_pair_order(
            pairs.select(*PAIR_KEY).where("title_i <> title_j")
        ).distinct()
    )
    positive_pairs = find_cooccurring_pairs(stored_pairs, baskets).withColumn(
        "picked", lit(1.0)
    )
    examples = join_spread(stored_pairs, positive_pairs, PAIR_KEY, "left")
    for side in "ij":
        examples = join_spread(
            materialize_if_large(examples),
            films.toDF(f"title_{side}", side),
            [f"title_{side}"],
        )
    scores = (token_score(f"i.{field}", f"j.{field}") for field in FILM_FIELDS)
    training_rows = examples.select(
        array(*scores, lit(1.0), coalesce("picked", lit(0.0))).alias("x")
    )
    n_features = len(FEATURES)
    moment_exprs = ", ".join(
        f"coalesce(sum(x[{a}] * x[{b}]), 0D)"
        for a in range(n_features)
        for b in range(n_features + 1)
    )
    n_examples, sums = training_rows.selectExpr(
        "count(*)", f"array({moment_exprs})"
    ).first()
    moments = np.reshape(sums, (n_features, n_features + 1))
    weights = np.linalg.solve(
        moments[:, :n_features] + l2_penalty * np.eye(n_features),
        moments[:, n_features],
    )
    weight_rows = [
        (feature, float(weight), n_examples)
        for feature, weight in zip(FEATURES, weights, strict=True)
    ]
    return create_small_dataframe(
        film_fields.sparkSession,
        weight_rows,
        "feature string, weight double, n_examples bigint",
    )


def find_cooccurring_pairs(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return distinct title pairs that co-occur in a basket. Large baskets contribute only those in ``pairs``."""
    basket_seeds = baskets.selectExpr(
        "basket_id", "array_distinct(array_compact(titles)) AS seeds"
    )
    small_basket_pairs = generate_seed_pairs(
        basket_seeds.where(f"size(seeds) <= {SMALL_BASKET_THRESHOLD}")
    ).select(*PAIR_KEY)
    large_basket_items = basket_seeds.where(
        f"size(seeds) > {SMALL_BASKET_THRESHOLD}"
    ).selectExpr("basket_id", "explode(seeds) AS title")
    large_basket_items = materialize(large_basket_items.distinct())
    title_counts = large_basket_items.groupBy("title").count()
    for side in "ij":
        pairs = join_spread(
            pairs, title_counts.toDF(f"title_{side}", f"n_{side}"), [f"title_{side}"]
        )
    # Join each pair to the large baskets on its less frequent title, then semi-join on the other title.
    probes = pairs.selectExpr(
        *PAIR_KEY,
        "if(n_i <= n_j, title_i, title_j) AS title",
        "if(n_i <= n_j, title_j, title_i) AS other",
    )
    candidates = join_tiled(materialize_if_large(probes), large_basket_items, ["title"])
    large_basket_pairs = candidates.join(
        large_basket_items.withColumnRenamed("title", "other"),
        ["basket_id", "other"],
        "left_semi",
    )
    return small_basket_pairs.union(large_basket_pairs.select(*PAIR_KEY)).distinct()
