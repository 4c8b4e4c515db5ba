"""Exact token counts for every prefix of every text, computed by dynamic programming (DP).

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary between adjacent
tokens. So a prefix's last token is the unique vocabulary suffix compatible with the last token of the remainder, and
``count[i] = count[i - len(last[i])] + 1``. A single pass fills the DP table without encoding the text.

The counts are delta-encoded in ``steps``: one signed byte per code point, holding the change in token count. Deltas can
be negative, since a longer prefix can have fewer tokens. Truncation and token budget queries need only the deltas.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, greatest, lit, substring

from reelkin.llm.arrays import byte_lengths, iter_slices
from reelkin.llm.documents import texts
from reelkin.llm.vocabulary import (
    SPLIT_PATTERN,
    WORD_BATCH_BYTES,
    BoundedCache,
    map_words,
    cache_per_worker,
    read_merges,
)

# Contractions in the split pattern that split into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = frozenset(["'re", "'ve", "'ll"])


def compute_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_bytes``, ``n_tokens`` and the prefix count deltas (``steps``) for each row.

    ``tokenizer_path`` is a byte-level BPE tokenizer in JSON format. No special tokens are added, and one that appears
    in a text counts as a single token. Null text is treated as empty and has no tokens. Rows are independent: ids may
    be null or duplicated, and an empty table gives an empty result. There is no shuffle.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixCounter, *read_merges(tokenizer_path)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows
            for batch in batches
            for rows in iter_slices(batch, "text", WORD_BATCH_BYTES)
        ):
            deltas = map_words(rows["text"], get_counter().steps)
            totals = np.array(
                [
                    np.frombuffer(row, np.int8).sum(dtype=np.int64)
                    for row in deltas.to_pylist()
                ]
            )
            columns = [*rows.columns, byte_lengths(rows["text"]), totals, deltas]
            yield pa.record_batch(
                columns, ["doc_id", "text", "n_bytes", "n_tokens", "steps"]
            )

    return texts(docs).mapInArrow(
        count_tokens,
        "doc_id long, text string, n_bytes long, n_tokens long, steps binary",
    )


def truncate_to_token_budget(
    prefix_counts: DataFrame, budget: int | Column
) -> DataFrame:
    """Truncate each text from :func:`compute_prefix_counts` to its longest prefix of at most ``budget`` tokens.

    Returns ``doc_id``, ``text``, ``n_tokens`` and ``truncated``. A null budget means no limit; a negative one means 0.
    """

    @arrow_udf("int")
    def find_longest_prefix(deltas: pa.Array, budgets: pa.Array) -> pa.Array:
        rows = zip(deltas.to_pylist(), budgets.to_pylist(), strict=True)
        return pa.array(
            [
                np.flatnonzero(running_counts(row) <= max_tokens)[-1]
                for row, max_tokens in rows
            ],
            pa.int32(),
        )

    length = find_longest_prefix(
        "steps", greatest(coalesce(lit(budget), "n_tokens"), lit(0))
    )
    return prefix_counts.select(
        "doc_id", "text", "steps", length.alias("length")
    ).select(
        "doc_id",
        F.left("text", "length").alias("text"),
        count_prefix_tokens(col("steps"), col("length")).alias("n_tokens"),
        (col("length") < F.length("steps")).alias("truncated"),
    )


def count_prefix_tokens(deltas: Column, length: Column) -> Column:
    """Return the token count of the first ``length`` code points when tokenized alone, or 0 for a null length."""

    @arrow_udf("long")
    def sum_deltas(prefixes: pa.Array) -> pa.Array:
        return pa.array(
            [running_counts(row or b"")[-1] for row in prefixes.to_pylist()], pa.int64()
        )

    return sum_deltas(substring(deltas, lit(1), length))


def running_counts(deltas: bytes) -> np.ndarray:
    """Return the token count of each prefix, from the empty prefix to the full text."""
    return np.frombuffer(b"\0" + deltas, np.int8).cumsum(dtype=np.int64)


class PrefixCounter:
    """Computes prefix token counts for one text at a time. Token ids follow rank: single bytes first, then merges."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]):
        self._numbers = {bytes([byte]): byte for byte in range(256)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._never = 256 + len(merges)
        for token_id, (left, right) in enumerate(merges, 256):
            pair = self._numbers.get(left), self._numbers.get(right)
            if None not in pair and self._seam_holds(pair):
                (
                    self._numbers[left + right],
                    self._parts[token_id],
                    self._merged[pair],
                ) = (token_id, pair, token_id)
        self._beginnings = {
            token[:end] for token in self._numbers for end in range(1, len(token) + 1)
        }
        self._states: dict[bytes, tuple] = {}
        self._latest, self._table = b"", ([self._state(b"")], [None], [0])
        self._may_follow = BoundedCache(self._seam_holds, 64 << 20)
        self._piece_steps = BoundedCache(self._steps_of_piece, 128 << 20)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._gaps = regex.compile(r"\s\s+").finditer
        special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._specials = re.compile(special_pattern).finditer
        self._needs_care = re.compile(rf"\s\s|{special_pattern}").search

    def steps(self, text: str) -> bytes:
        """Return the token count delta for each code point of ``text``, as signed bytes."""
        if not self._needs_care(text):
            return self._steps_of_pieces(text)
        parts, start = [], 0
        for special_match in self._specials(text):
            # A special token counts as ordinary text until its last character turns it into a single token.
            partial_deltas = self._ordinary_steps(text[start : special_match.end() - 1])
            partial_count = sum(
                array("b", partial_deltas[special_match.start() - start :])
            )
            parts += [partial_deltas, array("b", [1 - partial_count]).tobytes()]
            start = special_match.end()
        return b"".join([*parts, self._ordinary_steps(text[start:])])

    def _ordinary_steps(self, text: str) -> bytes:
        deltas = array("b", self._steps_of_pieces(text))
        for whitespace in self._gaps(text):
            # A whitespace run is one piece at the end of a prefix, but loses its last character once a word follows.
            if correction := sum(array("b", self._piece_steps[whitespace[0]])) - sum(
                deltas[whitespace.start() : whitespace.end()]
            ):
                deltas[whitespace.end() - 1] += correction
                deltas[whitespace.end()] -= correction
        return deltas.tobytes()

    def _steps_of_pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece_steps.__getitem__, self._pieces(text)))

    def _steps_of_piece(self, piece: str) -> bytes:
        data = piece.encode()
        counts = self._counts(data)
        if len(data) > len(piece):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        elif piece in _LONG_CONTRACTIONS:
            counts = [0, 1, 2, counts[3]]
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _counts(self, data: bytes) -> list[int]:
        """Return a piece's prefix token counts, reusing the DP table for the prefix shared with the previous piece."""
        (states, last_tokens, counts), is_compatible, common_prefix_len = (
            self._table,
            self._may_follow,
            0,
        )
        for current_byte, previous_byte in zip(data, self._latest, strict=False):
            if current_byte != previous_byte:
                break
            common_prefix_len += 1
        del (
            states[common_prefix_len + 1 :],
            last_tokens[common_prefix_len + 1 :],
            counts[common_prefix_len + 1 :],
        )
        self._latest, state = data, states[-1]
        for byte in data[common_prefix_len:]:
            transitions, _, suffix = state
            state = transitions.get(byte) or transitions.setdefault(
                byte, self._state(suffix + bytes([byte]))
            )
            for token, offset in state[1]:
                if (
                    last_tokens[offset] is None
                    or is_compatible[last_tokens[offset], token]
                ):
                    break
            counts.append(counts[offset] + 1)
            last_tokens.append(token)
            states.append(state)
        return counts

    def _state(self, suffix: bytes) -> tuple[dict, list[tuple[int, int]], bytes]:
        """Return the automaton state after reading ``suffix``.

        A state holds its cached transitions, ``(token id, -length)`` for each token ending here, and the matched bytes.
        """
        while suffix and suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._states:
            candidates = (suffix[start:] for start in range(len(suffix)))
            tokens = [
                (self._numbers[candidate], -len(candidate))
                for candidate in candidates
                if candidate in self._numbers
            ]
            self._states[suffix] = {}, tokens, suffix
        return self._states[suffix]

    def _seam_holds(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible, meaning that no BPE merge crosses their boundary.

        Undoes their merges in descending rank order. At each step, the two tokens at the boundary must not have a merge
        that takes priority over the one just undone. For equal ranks, the leftmost merge takes priority.
        """
        (left, right), rank_limit = pair, self._never
        while self._merged.get((left, right), self._never) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if right >= left:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                rank_limit, left = left, self._parts[left][1]
        return False
