r"""Format chat transcripts as training text with a loss mask, using only native Spark expressions.

The message template is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged into
one message, with their texts separated by ``<|im_sep|>``. Roles and texts are escaped by inserting a backslash after
each ``<`` that precedes ``|`` or a backslash. As a result, ``<|`` always starts a template marker, and the turns can
be parsed back losslessly.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from reelkin.llm.documents import text_or_empty

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
ROLE_NEWLINE = "<|nl|>"

_PREFIX_SUM_CHUNK_SIZE = 256


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``formatted`` text per ``conv_id``.

    ``loss_mask`` lists the ``start`` and ``end`` of each ``trained_role`` text as zero-based UTF-8 byte offsets. Turns
    are ordered by ``turn`` (nulls last), then role and text. Null roles and texts are treated as empty, duplicate rows
    are separate turns, and rows with a null ``conv_id`` form one conversation. Empty input returns an empty result.

    Requires one shuffle and collects each conversation into a single row. If that row could be too large, set
    ``turns_per_part`` to split conversations by turn number before the shuffle. The resulting rows are numbered by
    ``part`` and distributed across all tasks.
    """
    group_keys = [col("conv_id")]
    if turns_per_part:
        group_keys.append(expr(f"turn DIV {turns_per_part:d}").alias("part"))
    turn = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    conversations = turns.groupBy(*group_keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    segments = flatten(
        transform(
            _aggregate_messages(col("turns")),
            lambda message: _build_segments(message, trained_role),
        )
    )
    return conversations.select(
        *conversations.columns[:-1],
        inline(transform(array(segments), _build_text_and_mask)),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = unescape(
            replace(substring_index(message, "\n", 1), lit(ROLE_NEWLINE), lit("\n"))
        )
        body = replace(split(message, "\n", 2)[1], lit(END))
        parts = split(body, re.escape(SEPARATOR))
        roles = array_repeat(role, size(parts))
        return zip_with(
            roles,
            parts,
            lambda name, text: struct(name.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(split(formatted, re.escape(START)), lambda _, i: i > 0)
    return flatten(transform(messages, parse_message))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            )
        )

    return _let(
        formatted.cast("binary"),
        lambda data: transform(loss_mask, lambda span: extract_span(data, span)),
    )


def escape(text: Column) -> Column:
    """Escape text so that it cannot be parsed as a template marker."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def _aggregate_messages(turns: Column) -> Column:
    """Aggregate consecutive turns with the same ``role`` into a struct with an array of their ``texts``."""
    indices = sequence(lit(0), size(turns) - 1)

    def find_role_boundaries(offset: int) -> Column:
        return F.filter(
            indices,
            lambda i: ~turns[i]["role"].eqNullSafe(get(turns, i + offset)["role"]),
        )

    def build_message(first: Column, last: Column) -> Column:
        turn_texts = transform(sequence(first, last), lambda i: turns[i]["text"])
        return struct(turns[first]["role"].alias("role"), turn_texts.alias("texts"))

    return zip_with(find_role_boundaries(-1), find_role_boundaries(1), build_message)


def _build_segments(message: Column, trained_role: str) -> Column:
    """Render a message as ``text`` segments, each with a ``trained`` flag for inclusion in the loss mask."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        delimiter = when(index == size(message["texts"]) - 1, END).otherwise(SEPARATOR)
        return array(
            make_segment(escape(text), message["role"] == trained_role),
            make_segment(delimiter),
        )

    header = concat(
        lit(START),
        replace(escape(message["role"]), lit("\n"), lit(ROLE_NEWLINE)),
        lit("\n"),
    )
    return concat(
        array(make_segment(header)), flatten(transform(message["texts"], render_turn))
    )


def _build_text_and_mask(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        start = end - octet_length(segment["text"])
        return when(segment["trained"], struct(start.alias("start"), end.alias("end")))

    end_offsets = _let(
        transform(segments, lambda segment: octet_length(segment["text"])),
        _running_sums,
    )
    mask = array_compact(zip_with(segments, end_offsets, build_span))
    return struct(
        array_join(segments["text"], "").alias("formatted"), mask.alias("loss_mask")
    )


def _running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Appending copies the array, so sums are computed in small chunks, each offset by the total of the preceding chunks.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        sums = aggregate(
            chunk,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, size(chunk))

    def sum_chunk(chunk: Column) -> Column:
        return aggregate(chunk, lit(0), lambda acc, x: acc + x)

    def scan_chunks(chunks: Column) -> Column:
        running_totals = scan(transform(chunks, sum_chunk), lit(0))
        return flatten(
            zip_with(
                chunks,
                running_totals,
                lambda chunk, total: scan(chunk, total - sum_chunk(chunk)),
            )
        )

    chunk_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_CHUNK_SIZE))
    return _let(
        transform(
            chunk_starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        ),
        scan_chunks,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
