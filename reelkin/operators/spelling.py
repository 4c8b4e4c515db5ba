"""Exact edit-distance join that matches misspelled titles to catalog titles.

Each title is split into segments. Two edits affect at most two segments, so a matching title contains all the others,
in order and shifted by at most two positions. Candidates can therefore be found with an equi-join on a blocking key:
the title with two segments omitted. The key covers most of the title, so common prefixes such as "The Last" do not
cause skew. Remaining hot keys, as in a numbered series, are split recursively by blocking on the omitted text. Once
that text is down to two characters, titles that differ only in edited positions have the same distance, so only the
lexicographically smallest is kept. This bounds the number of catalog titles joined per key.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    levenshtein,
    lower,
    min_by,
    monotonically_increasing_id,
)

from reelkin.operators.skew import fan_out, join_spread, materialize_if_large
from reelkin.sources.scratch import materialize

MAX_DISTANCE = 2
SEGMENTS = 7

# A blocking key shared by more titles than this is a hot key and is refined before the join.
MAX_SHARING = 512

# Layouts are (i, j, middle_shift, end_shift): the omitted segments (gaps), and how far edits in them shift the text
# between and after them. Each gap's length changes by at most one; adjacent gaps merge, so only their total matters.
_GAPS = list(combinations(range(SEGMENTS), MAX_DISTANCE))
_UNSHIFTED_LAYOUTS = [(i, j, 0, 0) for i, j in _GAPS]
_SHIFTED_LAYOUTS = sorted(
    {
        (i, j, a if j > i + 1 else 0, a + b)
        for i, j in _GAPS
        for a in (-1, 0, 1)
        for b in (-1, 0, 1)
    }
)


def suggest_titles(unknown_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the nearest non-empty catalog title (``suggestion``) and its case-insensitive edit ``distance``.

    Expects distinct input titles. Both columns are null if no catalog title is within two edits. Ties are broken by
    ascending title.
    """
    unknown_titles = materialize(
        unknown_titles.withColumn("title_id", monotonically_increasing_id())
    )
    title_groups = catalog.where("title <> ''").groupBy(lower("title").alias("text"))
    known_titles = materialize(
        title_groups.agg(F.min("title").alias("suggestion")).withColumn(
            "known_id", monotonically_increasing_id()
        )
    )
    queries = unknown_titles.selectExpr("title_id", "lower(title) AS text")
    candidates = materialize_if_large(
        _candidates(
            queries, known_titles.select("known_id", "text"), known_titles
        ).distinct()
    )
    text_pairs = join_spread(candidates, known_titles, ["known_id"]).join(
        queries.toDF("title_id", "asked"), "title_id"
    )
    nearest = (
        text_pairs.withColumn("distance", levenshtein("asked", "text", MAX_DISTANCE))
        .where("distance >= 0")
        .groupBy("title_id")
        .agg(expr("min(struct(distance, suggestion)) AS nearest"))
    )
    return unknown_titles.join(nearest, "title_id", "left").selectExpr(
        "* EXCEPT (title_id, nearest)", "nearest.suggestion", "nearest.distance"
    )


def _candidates(asked: DataFrame, known: DataFrame, titles: DataFrame) -> DataFrame:
    """Return candidate ``(title_id, known_id)`` pairs that include each query's best match within two edits."""
    asked, known = _build_blocking_keys(
        asked, "title_id", _SHIFTED_LAYOUTS
    ), _build_blocking_keys(known, "known_id", _UNSHIFTED_LAYOUTS)
    probes = materialize(asked.drop("text"))
    index = materialize(
        known.selectExpr(
            "known_id", "remnant", f"length(text) > {MAX_DISTANCE} AS refinable"
        )
    )
    hot_keys = materialize(
        index.groupBy("remnant", "refinable").count().where(f"count > {MAX_SHARING}")
    )
    refinable_flags = [
        row.refinable for row in hot_keys.select("refinable").distinct().collect()
    ]
    unskewed_index = (
        join_spread(index, hot_keys, ["remnant"], "left_anti")
        if refinable_flags
        else index
    )
    candidates = join_spread(probes, unskewed_index, ["remnant"]).select(
        "title_id", "known_id"
    )
    for refinable in refinable_flags:
        keys = materialize(hot_keys.where(col("refinable") == refinable))
        join_sides = (
            materialize(join_spread(side, keys, ["remnant"], "left_semi"))
            for side in (asked, known)
        )
        candidates = candidates.union(
            (_candidates if refinable else _match_short_gaps)(*join_sides, titles)
        )
    return candidates


def _match_short_gaps(
    asked: DataFrame, known: DataFrame, titles: DataFrame
) -> DataFrame:
    """Match gaps of up to two characters, keeping the minimum title per pattern of matched and edited characters."""
    join_keys = ["remnant", "first", "second"]
    min_titles = (
        join_spread(known, titles.select("known_id", "suggestion"), ["known_id"])
        .withColumn("first", expr("explode(array('', substring(text, 1, 1)))"))
        .withColumn("second", expr("explode(array('', substring(text, 2, 1)))"))
        .groupBy(*join_keys)
        .agg(min_by("known_id", "suggestion").alias("known_id"))
    )
    matched_char = expr(
        "explode(array_union(array(''), regexp_extract_all(text, '(?s).', 0)))"
    )
    probes = asked.withColumn("first", matched_char).withColumn("second", matched_char)
    return join_spread(probes, min_titles, join_keys).select("title_id", "known_id")


def _build_blocking_keys(
    texts: DataFrame, id_column: str, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Build one blocking key per input row and layout.

    The output ``text`` holds the two gaps. The key, ``remnant``, hashes the remaining text and any parent key.
    """
    parent_key_expr = "remnant" if "remnant" in texts.columns else "0L AS remnant"
    exploded = fan_out(texts, id_column).selectExpr(
        id_column,
        parent_key_expr,
        "text",
        "length(text) AS n",
        f"inline(array{tuple(layouts)}) AS (i, j, middle_shift, end_shift)",
    )

    def build_offset_expr(segment: str, shift: str = "0") -> str:
        return f"(int(({segment}) * (n - end_shift) DIV {SEGMENTS}) + {shift})"

    def build_slice_expr(start: str, end: str) -> str:
        return f"substring(text, {start} + 1, {end} - {start})"

    i_start = build_offset_expr("i")
    i_end = build_offset_expr("i + 1", "middle_shift")
    j_start = build_offset_expr("j", "middle_shift")
    j_end = build_offset_expr("j + 1", "end_shift")
    return exploded.where("n > end_shift").selectExpr(
        id_column,
        f"xxhash64(remnant, n - end_shift, i, j, {build_slice_expr('0', i_start)}, {build_slice_expr(i_end, j_start)}, {build_slice_expr(j_end, 'n')}) AS remnant",
        f"if(j = i + 1, {build_slice_expr(i_start, j_end)}, {build_slice_expr(i_start, i_end)} || {build_slice_expr(j_start, j_end)}) AS text",
    )
