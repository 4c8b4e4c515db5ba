"""Match a table of regular expressions against a table of texts.

Each alternative of a pattern is joined to the texts on its rarest required n-gram, and the full regex runs only on
those candidates. A pattern with no required literal, such as ``^.{1,8}$``, has no join key. Such patterns are
evaluated by scanning the texts without a shuffle, one bounded batch of patterns per scan.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
)

from reelkin.functions.patterns import (
    fold_case,
    is_valid_pattern,
    required_literals,
    to_stack_safe_regex,
    try_match,
)
from reelkin.operators.ranking import top_k
from reelkin.operators.skew import (
    fan_out,
    fits_broadcast,
    join_spread,
    join_tiled,
    materialize_if_large,
)
from reelkin.sources.scratch import materialize, materialize_parts, get_in_memory_bytes

# Sizes in bytes of the n-grams used as join keys. Each alternative uses the largest size its literals allow.
GRAM_SIZES = (2, 3, 4, 6, 10)

# Target number of pattern characters inlined into one scan.
SCAN_BATCH_CHARS = 1 << 16

# Approximate memory per hash table row, excluding its strings.
_ROW_BYTES = 64


def match_patterns(
    patterns: DataFrame,
    texts: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> DataFrame:
    """Join each valid ``query_text`` in ``patterns`` to the other columns of every row whose ``text`` it matches.

    A match that overflows the stack is flagged ``undecided`` instead of failing the job. Matches are produced in
    batches, each with all rows for its patterns; ``reduce_batch`` can limit or aggregate a batch before it is written.
    """
    valid_patterns = (
        patterns.select("query_text").distinct().where(is_valid_pattern("query_text"))
    )
    valid_patterns = materialize(
        _with_gram_sizes(
            valid_patterns.withColumn("regex", to_stack_safe_regex("query_text"))
        )
    )
    texts = texts.where("text IS NOT NULL").withColumn(
        "text_id", monotonically_increasing_id()
    )
    texts = materialize(texts)

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        matches = candidates.withColumn("found", try_match("text", "regex")).where(
            "found IS NOT false"
        )
        return reduce_batch(
            matches.withColumn("undecided", isnull("found")).drop(
                "text_id", "text", "regex", "found"
            )
        )

    def iter_match_batches() -> Iterator[DataFrame]:
        yield verify_candidates(
            _find_ngram_candidates(valid_patterns.where("array_min(sizes) > 0"), texts)
        )
        for batch in _iter_pattern_batches(
            valid_patterns.where("array_min(sizes) = 0")
        ):
            pattern_array = arrays_zip(
                lit(list(batch)).alias("query_text"),
                lit(list(batch.values())).alias("regex"),
            )
            yield verify_candidates(texts.select(inline(pattern_array), "*"))

    return materialize_parts(iter_match_batches())


def _with_gram_sizes(patterns: DataFrame) -> DataFrame:
    """Add each alternative's required ``literals`` and n-gram ``sizes`` (0 if its literals are too short)."""
    max_length_expr = "array_max(transform(own, text -> octet_length(text)))"
    sizes_expr = f"transform(literals, own -> array_max(filter(array{(0, *GRAM_SIZES)}, n -> n <= {max_length_expr})))"
    return patterns.withColumn("literals", required_literals("query_text")).withColumn(
        "sizes", expr(sizes_expr)
    )


def _iter_pattern_batches(patterns: DataFrame) -> Iterator[dict[str, str]]:
    """Yield mappings from ``query_text`` to ``regex``, collecting one bounded batch to the driver at a time."""
    patterns = materialize(patterns.select("query_text", "regex"))
    n_batches = (
        patterns.selectExpr(f"ceil(sum(length(regex)) / {SCAN_BATCH_CHARS})").first()[0]
        or 0
    )
    for batch_id in range(n_batches):
        if batch := dict(
            patterns.where(
                f"pmod(xxhash64(query_text), {n_batches}) = {batch_id}"
            ).collect()
        ):
            yield batch


def _find_ngram_candidates(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pattern to the texts that contain the rarest n-gram of one of its alternatives.

    Texts produce several n-grams per byte, so these are only streamed and counted. Only the rarest n-grams are
    deduplicated, with the task count scaled to their volume.
    """
    alternatives = patterns.selectExpr(
        "query_text", "regex", "sizes", "posexplode(literals) AS (alternative, own)"
    )
    literals = alternatives.selectExpr(
        "* EXCEPT (sizes, own)",
        "sizes[alternative] AS n",
        "explode(CAST(own AS array<binary>)) AS bytes",
    )
    required_grams = materialize(_pieces(literals))
    casefolded = fan_out(texts, "text_id").select(
        "text_id", fold_case("text").cast("binary").alias("bytes")
    )
    text_grams = _pieces(casefolded.withColumn("n", explode(lit(list(GRAM_SIZES)))))
    gram_index = materialize(
        join_spread(
            text_grams, required_grams.select("gram").distinct(), ["gram"], "left_semi"
        )
    )
    gram_counts = join_spread(
        required_grams, gram_index.groupBy("gram").count(), ["gram"], "left"
    )
    rarest_grams = top_k(
        gram_counts, ["query_text", "alternative"], "count NULLS FIRST, gram", 1
    ).where("count > 0")
    rarest_grams = materialize(
        rarest_grams.select("query_text", "regex", "gram", "count")
    )
    pair_bytes_expr = (
        f"count * ({_ROW_BYTES}D + octet_length(query_text) + octet_length(regex))"
    )
    n_bytes = get_in_memory_bytes(texts) + (
        rarest_grams.selectExpr(f"sum({pair_bytes_expr})").first()[0] or 0
    )
    postings = join_spread(
        gram_index, rarest_grams.select("gram").distinct(), ["gram"], "left_semi"
    )
    pairs = join_tiled(
        materialize_if_large(fan_out(postings, "text_id", n_bytes=n_bytes).distinct()),
        rarest_grams,
        ["gram"],
    )
    candidates = fan_out(
        pairs.drop("gram", "count"), "text_id", n_bytes=n_bytes
    ).distinct()
    return candidates.join(
        texts.hint("broadcast" if fits_broadcast(texts) else "merge"), "text_id"
    )


def _pieces(texts: DataFrame) -> DataFrame:
    """Explode ``bytes`` into one hashed ``gram`` per n-gram. Unlike characters, bytes are sliced in constant time."""
    offsets = texts.where("length(bytes) >= n").selectExpr(
        "*", "explode(sequence(1, length(bytes) - n + 1)) AS start"
    )
    return offsets.selectExpr(
        "* EXCEPT (bytes, n, start)", "xxhash64(substring(bytes, start, n)) AS gram"
    )
