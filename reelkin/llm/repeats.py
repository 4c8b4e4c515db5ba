"""Exact substring deduplication, using suffix arrays that each fit in one task.

A window is a substring of ``length`` bytes within one document. Its anchor (minimizer) is the minimum hash of its
substrings of a fixed, shorter size, so equal windows have equal anchors. A segment is a run of windows with one anchor.

1. Count anchors across the corpus. A segment with a unique anchor has no repeated window and is not shuffled.
2. Shuffle the other segments to shards by anchor and sort their suffixes. Adjacent suffixes with a common prefix of
   ``length`` bytes are occurrences of the same string, and all but the earliest are repeats.
3. Send the repeat positions back to the source blocks, which remove them.

Hashes are used only for partitioning; matches are always confirmed by comparing bytes. To avoid skew, the windows of a
hot anchor are first deduplicated within their block, keeping the earliest, and then partitioned by full-window hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reelkin.llm.arrays import (
    to_binary_array,
    cuts,
    sliding_uint64_windows,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    flatten_text_bytes,
)
from reelkin.llm.blocks import (
    MESSAGE_SCHEMA,
    BlockHashCounter,
    aggregate_hash_counts,
    get_block_id,
    apply_per_shard,
    pack_messages,
    get_record_senders,
    unpack_messages,
    write_blocks,
)
from reelkin.llm.documents import texts
from reelkin.llm.suffix_array import compute_lcp_array, sort_suffixes
from reelkin.settings import IntSetting

MIN_REPEAT_BYTES = 100

# Maximum number of occurrences of an anchor for its segments to be sorted together on one shard.
HOT_ANCHOR_THRESHOLD = IntSetting("spark.reelkin.hotAnchor", 16_384)

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_RUN_DTYPE = np.dtype([("at", "u4"), ("windows", "u4")])
_SCAN_BYTES = 1 << 16
_SORT_BYTES = 1 << 20
_MESSAGE_BYTES = 16 << 20
_HOT_WINDOWS = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of windows, stored as parallel arrays of block offset, window count and partition key."""

    at: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "Segments":
        """Select segments by boolean mask, index array or slice."""
        return Segments(*(column[selection] for column in self))


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings of at least ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of UTF-8 bytes and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window that also occurs earlier: in a document with a smaller id, or with the same
    id at a smaller offset. Occurrences may overlap, never cross documents and are matched against the original input.
    A span boundary can fall inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and null ids sort last. Duplicate rows do not precede each other, so they get the
    same result. An empty table gives an empty result.
    """
    if length < 8:
        raise ValueError("the length must be at least 8 bytes")
    blocks = write_blocks(texts(docs))
    n_shards = blocks.shards
    hot_threshold = HOT_ANCHOR_THRESHOLD.get(docs.sparkSession)

    def request_anchor_counts(rows: pa.Table) -> pa.Table:
        return BlockHashCounter(
            find_segments(*flatten_text_bytes(rows["text"]), length).key, n_shards
        ).requests(get_block_id(rows))

    def emit_candidates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        segments = find_segments(*flatten_text_bytes(rows["text"]), length)
        counts = BlockHashCounter(segments.key, n_shards).totals(replies)
        regular_segments = segments.where((counts > 1) & (counts <= hot_threshold))
        hot_segments = segments.where(counts > max(hot_threshold, 1))
        return pa.concat_tables(
            _build_block_messages(
                rows, regular_segments, hot_segments, length, n_shards
            )
        )

    candidates = blocks.receive(
        aggregate_hash_counts(blocks.send(request_anchor_counts)),
        emit_candidates,
        MESSAGE_SCHEMA,
    )
    repeat_runs = apply_per_shard(
        candidates, lambda messages: _find_shard_repeats(messages, length)
    )
    return blocks.receive(
        repeat_runs,
        lambda rows, replies: _remove_repeated_spans(
            rows, unpack_messages(replies, _RUN_DTYPE), length
        ),
        _RESULT_SCHEMA,
    )


def find_segments(data: np.ndarray, bounds: np.ndarray, length: int) -> Segments:
    """Split the documents delimited by ``bounds`` into segments. Anchor ties resolve to the leftmost position."""
    n_candidates = _max_windows_per_anchor(length)
    is_window_start = np.ones(len(data), bool)
    tail_sizes = np.minimum(np.diff(bounds), length - 1)
    is_window_start[concat_ranges(bounds[1:] - tail_sizes, tail_sizes)] = False
    parts = [
        Segments(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
        hashes = _hash_substrings(
            sliding_uint64_windows(chunk),
            slice(len(chunk) - length + n_candidates),
            length - n_candidates + 1,
        )
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        anchors = np.where(
            is_window_start[chunk_start : chunk_start + len(rolling_min)],
            rolling_min.astype(np.int32),
            -1,
        )
        starts, sizes = find_runs(anchors)
        parts.append(
            Segments(chunk_start + starts, sizes, mix64(hashes[anchors[starts]])).where(
                anchors[starts] >= 0
            )
        )
    return Segments(*map(np.concatenate, zip(*parts, strict=True)))


def _max_windows_per_anchor(length: int) -> int:
    """Return the maximum number of windows that can share an anchor.

    The anchor substring is about a third of a window, so it rarely repeats unless the window does.
    """
    return length - max(8, length // 24 * 8) + 1


def _hash_substrings(
    uint64_windows: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position."""
    hashes = uint64_windows[size - 8 :][positions] * _HASH_MULTIPLIER
    for offset in range(0, size - 8, 8):
        hashes ^= hashes >> 29
        hashes += uint64_windows[offset:][positions]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _segment_record_dtype(length: int) -> np.dtype:
    """Return the dtype of a shuffled segment. ``settled`` marks a known repeat, which the shard just passes through."""
    header_fields = [
        ("at", "u4"),
        ("windows", "u4"),
        ("key", "u4"),
        ("settled", "?"),
        ("doc_id", "i8"),
        ("offset", "u4"),
    ]
    return np.dtype(
        [*header_fields, ("bytes", "u1", length + _max_windows_per_anchor(length) - 1)]
    )


def _build_block_messages(
    rows: pa.Table,
    regular_segments: Segments,
    hot_segments: Segments,
    length: int,
    n_shards: int,
) -> Iterator[pa.Table]:
    """Yield the messages that send one block's candidate segments to their shards."""
    data, bounds = flatten_text_bytes(rows["text"])
    doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    record_dtype = _segment_record_dtype(length)
    width = record_dtype["bytes"].shape[0]
    substrings = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )

    def locate_in_documents(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.searchsorted(bounds, positions, "right") - 1
        return doc_ids[row_idx], positions - bounds[row_idx]

    def pack_segments(
        segments: Segments, is_known_repeat: bool = False
    ) -> Iterator[pa.Table]:
        segments = segments.where(np.argsort(segments.key % n_shards, kind="stable"))
        for start in range(0, len(segments.at) + 1, _MESSAGE_BYTES // width):
            positions, n_windows, keys = segments.where(
                slice(start, start + _MESSAGE_BYTES // width)
            )
            records = np.zeros(len(positions), record_dtype)
            records["at"], records["windows"], records["key"], records["settled"] = (
                positions,
                n_windows,
                keys >> 32,
                is_known_repeat,
            )
            if not is_known_repeat:
                records["doc_id"], records["offset"] = locate_in_documents(positions)
                records["bytes"] = substrings[positions] * (
                    np.arange(width) < (n_windows + length - 1)[:, None]
                )
            yield pack_messages(get_block_id(rows), keys % n_shards, records)

    yield from pack_segments(regular_segments)
    hot_segments = hot_segments.where(np.argsort(hot_segments.key, kind="stable"))
    for start, end in cuts(hot_segments.windows, _HOT_WINDOWS):
        positions = concat_ranges(
            hot_segments.at[start:end], hot_segments.windows[start:end]
        )
        hot_windows = Segments(
            positions,
            np.ones_like(positions),
            mix64(_hash_substrings(sliding_uint64_windows(data), positions, length)),
        )
        hot_windows = hot_windows.where(np.argsort(hot_windows.key))
        is_repeat = _is_repeat(
            data, hot_windows.at, *locate_in_documents(hot_windows.at), length
        )
        yield from pack_segments(hot_windows.where(~is_repeat))
        positions, n_windows = _find_consecutive_runs(hot_windows.at[is_repeat])
        yield from pack_segments(
            Segments(positions, n_windows, mix64(positions.view(np.uint64))),
            is_known_repeat=True,
        )


def _find_shard_repeats(messages: pa.Table, length: int) -> pa.Table:
    """Find the runs of repeated windows in one shard and return them as messages to their source blocks."""
    records = unpack_messages(messages, _segment_record_dtype(length))
    block_ids = get_record_senders(messages)
    width = records.dtype["bytes"].shape[0]
    known_repeat_idx = np.flatnonzero(records["settled"])
    matches = [
        (
            known_repeat_idx,
            np.zeros_like(known_repeat_idx),
            records["windows"][known_repeat_idx],
        )
    ]
    key_order = np.flatnonzero(~records["settled"])
    key_order = key_order[np.argsort(records["key"][key_order])]
    group_sizes = find_runs(records["key"][key_order])[1]
    group_offsets = sizes_to_offsets(group_sizes)
    for start, end in cuts(group_sizes * width, _SORT_BYTES):
        batch_indices = key_order[group_offsets[start] : group_offsets[end]]
        segments = records[batch_indices]
        data = segments["bytes"].ravel()
        n_windows = segments["windows"].astype(np.int64)
        order = sort_suffixes(
            data,
            concat_ranges(np.arange(len(batch_indices)) * width, n_windows),
            length,
        )
        segment_idx, offsets = np.divmod(order, width)
        is_repeat = _is_repeat(
            data,
            order,
            segments["doc_id"][segment_idx],
            segments["offset"][segment_idx] + offsets,
            length,
        )
        starts, counts = _find_consecutive_runs(order[is_repeat])
        matches.append((batch_indices[starts // width], starts % width, counts))
    record_idx, offsets, counts = map(np.concatenate, zip(*matches, strict=True))
    repeat_runs = np.empty(len(record_idx), _RUN_DTYPE)
    block_order = np.argsort(record_idx)
    repeat_runs["at"], repeat_runs["windows"] = (
        records["at"][record_idx] + offsets,
        counts,
    )
    return pack_messages(
        messages["receiver"][0].as_py(),
        block_ids[record_idx[block_order]],
        repeat_runs[block_order],
    )


def _is_repeat(
    data: np.ndarray,
    order: np.ndarray,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence. Equal windows must be adjacent in ``order``."""
    starts = np.flatnonzero(
        np.append(True, compute_lcp_array(data, order, length) < length)
    )
    sizes = np.diff(starts, append=len(order))
    in_later_document = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    offsets = np.where(in_later_document, np.iinfo(np.int64).max, offsets)
    return offsets > np.repeat(np.minimum.reduceat(offsets, starts), sizes)


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive positions."""
    positions = np.sort(positions)
    starts, sizes = find_runs(positions - np.arange(len(positions)))
    return positions[starts], sizes


def _remove_repeated_spans(
    rows: pa.Table, repeat_runs: np.ndarray, length: int
) -> pa.Table:
    """Merge runs of repeated windows into byte spans and remove them from their documents."""
    data, bounds = flatten_text_bytes(rows["text"])
    repeat_runs = repeat_runs[np.argsort(repeat_runs["at"])]
    starts = repeat_runs["at"].astype(np.int64)
    ends = starts + repeat_runs["windows"] + length - 1
    row_idx = np.searchsorted(bounds, starts, "right") - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    n_spans = np.bincount(row_idx[is_gap[:-1]], minlength=len(rows))
    keep_mask = np.repeat(
        np.arange(2 * len(starts) + 1) % 2 == 0,
        np.diff(np.sort([0, *starts, *ends, len(data)])),
    )
    doc_starts = bounds[sizes_to_segment_ids(n_spans)]
    span_offsets = sizes_to_offsets(n_spans)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[keep_mask], bounds - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
