"""Brute-force reference implementations of similarity scoring in pure Python."""

import random
from collections import Counter
from collections.abc import Collection, Mapping

BAG_SCHEMA = "key bigint, title string, tokens array<string>"
Bag = tuple[int, str | None, list[str]]


def generate_random_bags(seed: int, n: int = 150) -> list[Bag]:
    """Generate skewed bags: one title, one token list and a few tokens each occur in about a third of the items."""
    rng = random.Random(seed)
    token_pool = (
        ["drama"] * 30
        + ["war"] * 12
        + ["", "a", "b", "c"] * 5
        + [f"rare{i}" for i in range(90)]
    )
    titles = [None, "é", "Z", "🎬", "＊", *(f"t{i}" for i in range(n))]
    duplicate_tokens = ["drama", "war", "ann", "ann", "bo"]
    return [
        (
            key,
            "" if rng.random() < 0.33 else rng.choice(titles),
            (
                duplicate_tokens
                if rng.random() < 0.3
                else rng.choices(token_pool, k=rng.randint(0, 7))
            ),
        )
        for key in rng.sample(range(-n, n), n)
    ]


def dot(left: Mapping[str, float], right: Mapping[str, float]) -> float:
    return float(sum(weight * right.get(token, 0) for token, weight in left.items()))


def best(
    query: Mapping[str, float],
    excluded_titles: Collection[str],
    bags: list[Bag],
    k: int,
) -> list[tuple]:
    """Return ``(rank, key, title, score)`` for the top-k bags for a query."""
    scored = [
        (-dot(query, Counter(tokens)), title, key)
        for key, title, tokens in bags
        if title not in (None, *excluded_titles)
    ]
    return [
        (rank, key, title, abs(neg_score))
        for rank, (neg_score, title, key) in enumerate(sorted(scored)[:k], 1)
    ]


def compute_expected_neighbors(
    query_bags: list[Bag], bags: list[Bag], k: int
) -> list[tuple]:
    return [
        (key, *row)
        for key, title, tokens in query_bags
        if title is not None
        for row in best(Counter(tokens), [title], bags, k)
    ]


def compute_expected_profile_neighbors(
    baskets: list[tuple[int, list[str]]], bags: list[Bag], k: int
) -> list[tuple]:
    rows = []
    for basket_id, seed_titles in baskets:
        seed_vectors = [
            Counter(tokens) for _, title, tokens in bags if title in seed_titles
        ]
        if seed_vectors:
            rows += [
                (basket_id, *row)
                for row in best(sum(seed_vectors, Counter()), seed_titles, bags, k)
            ]
    return rows


def score_all_pairs(bags: list[Bag]) -> list[tuple]:
    """Return ``(key, key, title, title, score)`` for every pair, with its two titles in ascending order."""
    vectors = [
        (key, title, Counter(tokens))
        for key, title, tokens in bags
        if title is not None
    ]
    return [
        (i, j, a, b, dot(x, y)) for i, a, x in vectors for j, b, y in vectors if a < b
    ]
