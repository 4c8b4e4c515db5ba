"""Two-stage suffix sorting of the bytes in one task (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (smaller than their successors) are sorted by comparison. The order of L-type suffixes is induced:
suffixes with the same first byte are ordered like their successors, so one scan over the buckets places them all.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm.arrays import sliding_uint64_windows, concat_ranges, find_runs

_SUFFIX_BATCH_SIZE = 4096


def sort_suffixes(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``positions``, given in ascending order, by the first ``depth`` bytes of their suffixes.

    The data is treated as zero-padded. Suffixes with the same first ``depth`` bytes are adjacent, in unspecified order.
    """
    # The two sentinel bytes ensure that every run of L-type suffixes ends at an S-type suffix.
    data = np.concatenate([data, np.zeros(depth + 1, np.uint8), np.ones(1, np.uint8)])
    is_s_type = _is_smaller_than_successor(data)
    is_requested = np.zeros(len(data), bool)
    is_requested[positions] = True
    is_needed = _with_successors(is_requested, is_s_type)
    order = _induced_sort(
        data,
        _sort_directly(data, np.flatnonzero(is_needed & is_s_type), depth),
        is_needed & ~is_s_type,
    )
    return order[is_requested[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent suffixes in ``order``, capped at ``depth``."""
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth + 1, np.uint8)]), depth + 1
    )
    lengths = np.empty(max(len(order) - 1, 0), np.int64)
    for start in range(0, len(lengths), _SUFFIX_BATCH_SIZE):
        batch = prefixes[order[start : start + _SUFFIX_BATCH_SIZE + 1]]
        is_mismatch = batch[:-1] != batch[1:]
        is_mismatch[:, depth] = True
        lengths[start : start + _SUFFIX_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    return lengths


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(data)
    return np.repeat(np.append(data[starts[:-1]] < data[starts[1:]], False), sizes)


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask with the successors needed for induced sorting, through the next S-type suffix."""
    run_ends = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    s_positions = np.flatnonzero(is_s_type)
    is_needed = is_requested.copy()
    is_needed[
        concat_ranges(
            run_ends + 1, s_positions[np.searchsorted(s_positions, run_ends)] - run_ends
        )
    ] = True
    return is_needed


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort by the first eight bytes, then break ties by the eight bytes after each group's common prefix."""
    uint64_windows = sliding_uint64_windows(data, depth)
    order = positions[np.argsort(uint64_windows[positions].byteswap())]
    tied_idx, is_group_start = np.arange(len(order)), np.append(
        True, np.diff(uint64_windows[order]) != 0
    )
    while len(tied_idx):
        lcp = np.append(depth, compute_lcp_array(data, order[tied_idx], depth))
        lcp[is_group_start] = depth
        group_ids = np.cumsum(is_group_start) - 1
        group_lcp = np.minimum.reduceat(lcp, np.flatnonzero(is_group_start))[group_ids]
        tied_idx, group_ids, group_lcp = (
            values[group_lcp < depth] for values in (tied_idx, group_ids, group_lcp)
        )
        keys = uint64_windows[order[tied_idx] + group_lcp].byteswap()
        permutation = np.lexsort((keys, group_ids))
        order[tied_idx] = order[tied_idx[permutation]]
        is_group_start = np.append(
            True, (np.diff(group_ids) != 0) | (np.diff(keys[permutation]) != 0)
        )
    return order


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets in ascending order, queueing each L-type predecessor in the bucket of its first byte.

    Within a bucket, induced suffixes precede S-type suffixes. A bucket's queue may grow while it is scanned.
    """
    bounds = np.searchsorted(data[sorted_s_suffixes], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = [sorted_s_suffixes[:0]]

    def scan(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        starts, sizes = find_runs(data[predecessors])
        for byte, start, size in zip(
            data[predecessors[starts]].tolist(),
            starts.tolist(),
            sizes.tolist(),
            strict=True,
        ):
            queues[byte].append(predecessors[start : start + size])

    for byte, queue in enumerate(queues):
        while queue:
            pending = np.concatenate(queue)
            queue.clear()
            scan(pending)
        if bounds[byte] < bounds[byte + 1]:
            scan(sorted_s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(order)
