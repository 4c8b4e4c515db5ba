"""Word shingles.

ASCII letters are lowercased, and text is split into words on ASCII whitespace. A shingle is ``width`` consecutive
words. A text with fewer words yields a single shingle containing all of them, and a text without words yields none.
"""

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import (
    sliding_uint64_windows,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    iter_slices,
    flatten_text_bytes,
)

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def exact_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of one text as word tuples rather than hashes."""
    words = text.encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and the shingle count of each text."""
    word_hashes, n_words = _word_hashes(texts)
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.zeros(len(word_hashes) + width * (len(n_words) + 1), np.uint64)
    text_starts = sizes_to_offsets(n_words + width)[:-1]
    padded[concat_ranges(text_starts, n_words)] = word_hashes
    combined = padded[:-width].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset - width]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return mix64(combined[concat_ranges(text_starts, counts)]), counts


def shingle_sets(rows: pa.Table | pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each ``text`` in ascending order."""
    sets = []
    for batch in iter_slices(rows, "text"):
        hashes, counts = shingle_hashes(batch["text"], width)
        for row_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            row_hashes.sort()
            sets.append(row_hashes[find_run_starts(row_hashes)])
    return sets


def _word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_text_bytes(texts)
    data = np.insert(data, bounds, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[::2]
    sizes = word_bounds[1::2] - word_bounds[::2]
    uint64_windows = sliding_uint64_windows(data)
    hashes = mix64(
        uint64_windows[starts] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    long_word_idx = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_word_idx] - 1) // 8
    word_idx = long_word_idx[sizes_to_segment_ids(n_extra_chunks)]
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = mix64(
        mix64(
            uint64_windows[starts[word_idx] + offsets]
            & _LEADING_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        ^ offsets.view("u8")
    )
    np.add.at(hashes, word_idx, chunk_hashes)
    return mix64(hashes), np.diff(
        np.searchsorted(starts, bounds + np.arange(len(bounds)))
    )
