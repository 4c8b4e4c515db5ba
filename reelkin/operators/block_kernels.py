"""Per-partition kernels for :mod:`reelkin.operators.blocks` that compute dot products within bounded-size blocks.

Each kernel reads a partition of query rows (``asks``) and candidate rows (``offered``), sorted by block with
candidates first, and emits only the selected results. The module depends only on NumPy and Arrow, and is pickled by
value for the executors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small blocks are scored together, about this many rows at a time. Large ones are split into slices of this many cells.
PACKED_BLOCK_ROWS = 128
SLICE_CELLS = 1 << 17

# Tokens in more than 1 / DENSE_RATIO of the candidates use dense matrix multiplication; the rest use the sparse path.
DENSE_RATIO = 32

# All-pairs output is tiled by this many candidates, so repeated titles are close enough for file compression to work.
STRIP_ROWS = 64


class Entries(NamedTuple):
    """The non-zero entries of sparse vectors in coordinate (COO) format. ``seat`` is the row index."""

    seat: np.ndarray
    token: np.ndarray
    weight: np.ndarray
    position: np.ndarray

    def where(self, indexer: np.ndarray) -> "Entries":
        """Select entries by boolean mask or index array."""
        return Entries(*(column[indexer] for column in self))


class CandidateIndex:
    """An inverted index from tokens to a block's candidate rows."""

    def __init__(self, entries: Entries, n_candidates: int):
        self.entries = entries.where(np.argsort(entries.token))
        self.tokens, self.first, self.holders = np.unique(
            self.entries.token, return_index=True, return_counts=True
        )
        self.dense = self.holders * DENSE_RATIO > n_candidates
        self.matrix = self._dense_part(
            self.entries.where(np.repeat(self.dense, self.holders)), n_candidates
        ).T.copy()

    def dot(self, query_entries: Entries, n_queries: int) -> np.ndarray:
        """Compute the dot product of every query with every candidate."""
        token_idx = np.searchsorted(self.tokens, query_entries.token)
        is_indexed = (
            np.searchsorted(self.tokens, query_entries.token, "right") > token_idx
        )
        query_entries = query_entries.where(is_indexed)
        token_idx = token_idx[is_indexed]
        is_dense = self.dense[token_idx]
        scores = (
            self._dense_part(query_entries.where(is_dense), n_queries) @ self.matrix
        )
        sparse_entries = query_entries.where(~is_dense)
        token_idx = token_idx[~is_dense]
        entry_idx, posting_idx = _expand_ranges(
            self.first[token_idx], self.holders[token_idx]
        )
        flat_idx = (
            sparse_entries.seat[entry_idx] * scores.shape[1]
            + self.entries.seat[posting_idx]
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            sparse_entries.weight[entry_idx] * self.entries.weight[posting_idx],
        )
        return scores

    def _dense_part(self, entries: Entries, n_rows: int) -> np.ndarray:
        dense_tokens = self.tokens[self.dense]
        matrix = np.zeros((n_rows, len(dense_tokens)))
        matrix[entries.seat, np.searchsorted(dense_tokens, entries.token)] = (
            entries.weight
        )
        return matrix


class QuerySlice(NamedTuple):
    """A slice of queries and their candidates. ``barred`` masks cross-block pairs and excluded titles."""

    askers: np.ndarray
    offered: np.ndarray
    barred: np.ndarray
    entries: Entries
    offers: CandidateIndex

    def dot(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Compute all query-candidate dot products, optionally using only the query entries in ``mask``."""
        return self.offers.dot(
            self.entries if mask is None else self.entries.where(mask), len(self.askers)
        )


def best_per_seat(
    batches: Batches, k: int, decimals: int, distinct_titles: bool
) -> Batches:
    """Yield each query row's ``key`` and its top ``k`` candidates as ``entries``. Ties are broken by row order.

    An entry's first field is ``cost``, the negated rounded score, so an ascending sort puts entries in rank order.
    """
    for batch in _align_batches_to_blocks(batches):
        matches = []
        for query_slice in _iter_slices(batch):
            scores = query_slice.dot()
            n_candidates = len(query_slice.offered)
            sort_keys = np.rint(scores * 10.0**decimals) * -n_candidates + np.arange(
                n_candidates
            )
            sort_keys[query_slice.barred] = np.inf
            if distinct_titles:
                title_hashes = batch["title_hash"].to_numpy()[query_slice.offered]
                is_first = np.append(True, title_hashes[1:] != title_hashes[:-1])
                min_per_title = np.minimum.reduceat(
                    sort_keys, np.flatnonzero(is_first), axis=1
                )
                sort_keys[sort_keys > min_per_title[:, np.cumsum(is_first) - 1]] = (
                    np.inf
                )
            top_idx = np.argpartition(sort_keys, min(k, n_candidates) - 1, axis=1)[
                :, :k
            ]
            row, column = np.nonzero(
                np.take_along_axis(sort_keys, top_idx, axis=1) < np.inf
            )
            matches.append(
                (
                    query_slice.askers[row],
                    query_slice.offered[top_idx[row, column]],
                    scores[row, top_idx[row, column]],
                )
            )
        if matches:
            query_idx, neighbor_idx, score = map(
                np.concatenate, zip(*matches, strict=True)
            )
            cost = 0 - np.rint(score * 10.0**decimals)
            fields = (
                cost,
                batch["title"].take(neighbor_idx),
                batch["key"].take(neighbor_idx),
                score,
            )
            entries = pa.StructArray.from_arrays(
                fields, ("cost", "neighbor_title", "neighbor_key", "score")
            )
            query_rows, starts = np.unique(query_idx, return_index=True)
            neighbor_lists = pa.ListArray.from_arrays(
                np.append(starts, len(query_idx)).astype(np.int32), entries
            )
            yield pa.record_batch(
                {"key": batch["key"].take(query_rows), "entries": neighbor_lists}
            )


def pairs_from_threshold(
    batches: Batches, threshold: float, as_overlap: bool
) -> Batches:
    """Yield pairs whose dot product (Jaccard similarity if ``as_overlap``) meets the threshold, earlier row first."""
    for batch in _align_batches_to_blocks(batches):
        sizes, matches = batch["tokens"].value_lengths().to_numpy(), []
        for query_slice, pair_mask, _ in _iter_unique_pairs(batch):
            scores = query_slice.dot()
            if as_overlap:
                scores /= (
                    sizes[query_slice.askers, None]
                    + sizes[query_slice.offered]
                    - scores
                )
            row, column = np.nonzero(pair_mask & (scores >= threshold))
            matches.append(
                (
                    query_slice.askers[row],
                    query_slice.offered[column],
                    scores[row, column],
                )
            )
        for left_idx, right_idx, score in (pairs for pairs in matches if len(pairs[0])):
            columns = [
                batch[name].take(indices)
                for name in ("key", "title")
                for indices in (left_idx, right_idx)
            ]
            yield pa.record_batch(
                [*columns, score],
                ["key", "neighbor_key", "title", "neighbor_title", "score"],
            )


def all_scores(batches: Batches) -> Batches:
    """Score each query against every candidate whose title sorts after its own, including zero scores."""
    for batch in _align_batches_to_blocks(batches):
        titles = batch["title"]
        rank = pc.rank(titles, tiebreaker="dense").to_numpy()
        for query_slice in _iter_slices(batch):
            row, column = np.nonzero(
                (rank[query_slice.askers, None] < rank[query_slice.offered])
                & ~query_slice.barred
            )
            tile_order = np.argsort(column // STRIP_ROWS, kind="stable")
            row, column = row[tile_order], column[tile_order]
            title_columns = titles.take(query_slice.askers[row]), titles.take(
                query_slice.offered[column]
            )
            yield pa.record_batch(
                [*title_columns, query_slice.dot()[row, column]],
                ["title_i", "title_j", "score"],
            )


def score_shifts(batches: Batches) -> Batches:
    """Yield histogram corrections: the pair count per integer ``score``, minus the count using only common tokens."""
    corrections = np.zeros(1, np.int64)
    for batch in _align_batches_to_blocks(batches):
        for query_slice, pair_mask, is_rare in _iter_unique_pairs(batch):
            delta = np.bincount(
                query_slice.dot()[pair_mask].astype(np.int64),
                minlength=len(corrections),
            )
            delta -= np.bincount(
                query_slice.dot(~is_rare)[pair_mask].astype(np.int64),
                minlength=len(delta),
            )
            corrections = delta + np.pad(
                corrections, (0, len(delta) - len(corrections))
            )
    yield pa.record_batch(
        {"score": np.arange(len(corrections), dtype=np.float64), "n_pairs": corrections}
    )


def _iter_unique_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[QuerySlice, np.ndarray, np.ndarray]]:
    """Yield each slice with a mask of the pairs to count and a mask of the queries' rare entries.

    To deduplicate across blocks, a pair is counted only in the block of its lowest shared rare token.
    """
    block_ids = batch["block"].to_numpy()
    n_rare = batch["n_rare"].to_numpy()
    for query_slice in _iter_slices(batch):
        entry_rows = query_slice.askers[query_slice.entries.seat]
        is_rare = query_slice.entries.position < n_rare[entry_rows]
        is_duplicate = (
            query_slice.dot(
                is_rare & (query_slice.entries.token < block_ids[entry_rows])
            )
            > 0
        )
        yield query_slice, (query_slice.askers[:, None] < query_slice.offered) & ~(
            query_slice.barred | is_duplicate
        ), is_rare


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch rows so that each query is batched with all candidates in its block. Queries need not fit in memory."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        block_ids = combined["block"].to_numpy()
        is_candidate = combined["offered"].to_numpy(zero_copy_only=False)
        last_block_start = np.searchsorted(block_ids, block_ids[-1])
        yield combined.slice(0, last_block_start) if is_candidate[-1] else combined
        carryover = [
            combined.slice(last_block_start, is_candidate[last_block_start:].sum())
        ]
    yield from carryover


def _iter_slices(batch: pa.RecordBatch) -> Iterator[QuerySlice]:
    block_ids, title_hashes, is_query, is_candidate = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("block", "title_hash", "asks", "offered")
    )
    if not is_query.any():
        return
    excluded_hashes = (
        batch["excluded_hashes"].flatten().to_numpy().reshape(len(batch), -1)
    )
    sizes = batch["tokens"].value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    tokens, weights = (
        batch[name].flatten().to_numpy() for name in ("tokens", "weights")
    )

    def get_entries(rows: np.ndarray) -> Entries:
        row_idx, flat_idx = _expand_ranges(offsets[rows], sizes[rows])
        return Entries(
            row_idx,
            tokens[flat_idx],
            weights[flat_idx],
            flat_idx - offsets[rows][row_idx],
        )

    _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
    split_points = starts[
        (np.diff(starts // PACKED_BLOCK_ROWS, prepend=0) > 0)
        | (lengths > PACKED_BLOCK_ROWS)
    ]
    for rows in np.split(np.arange(len(batch)), split_points):
        query_rows = rows[is_query[rows]]
        candidate_rows = rows[is_candidate[rows]]
        if not (len(query_rows) and len(candidate_rows)):
            continue
        candidate_index = CandidateIndex(
            get_entries(candidate_rows), len(candidate_rows)
        )
        slice_size = max(1, SLICE_CELLS // max(candidate_index.matrix.shape))
        for slice_rows in np.split(
            query_rows, range(slice_size, len(query_rows), slice_size)
        ):
            is_excluded = block_ids[slice_rows, None] != block_ids[candidate_rows]
            for hashes in excluded_hashes[slice_rows].T:
                is_excluded |= hashes[:, None] == title_hashes[candidate_rows]
            yield QuerySlice(
                slice_rows,
                candidate_rows,
                is_excluded,
                get_entries(slice_rows),
                candidate_index,
            )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges into two flat arrays: the range id and the index of each element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )
