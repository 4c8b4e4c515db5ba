"""Byte-level BPE as a tree reduction.

Encodings form a monoid: :meth:`TreeCodec.join` of two encodings is the encoding of their concatenated bytes, and the
empty encoding is the identity. Text is therefore encoded by recursively splitting it in half, down to single bytes,
and joining the results bottom-up.

A join re-encodes only a window around the boundary. A token sequence is the BPE encoding of its bytes if and only if
every adjacent pair is, because the first merge to cross a boundary would also cross it in that pair alone. Pairs
inside and outside the window are already known to be valid. The window doubles until the two pairs at its edges are
valid too, which guarantees that no token outside it changes.
"""

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelkin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    iter_slices,
    flatten_text_bytes,
)
from reelkin.llm.documents import texts
from reelkin.llm.vocabulary import (
    SPLIT_PATTERN,
    WORD_BATCH_BYTES,
    BoundedCache,
    map_words,
    cache_per_worker,
    read_ranks,
)

Tokens = tuple[bytes, ...]

_LEAF_IDS = 1 << 14


def encode(docs: DataFrame, ranks_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize each document using the ranks in a ``.tiktoken`` file, returning ``doc_id`` and token ``ids``.

    The full text is encoded, one split-pattern match at a time, with no special tokens. If ``round_trip`` is set, the
    same task also adds the ``decoded`` column that :func:`decode` would produce.

    Null or empty text yields no ids. Rows are processed independently: ``doc_id`` may be null or duplicated, and empty
    input returns an empty result. Encoding requires no shuffle.
    """
    get_codec = cache_per_worker(docs.sparkSession, TreeCodec, read_ranks(ranks_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch, "text", WORD_BATCH_BYTES)
        ):
            for subchunk in iter_slices(
                chunk.append_column("ids", get_codec().encode(chunk["text"])), "text"
            ):
                encoded = subchunk.drop_columns("text")
                yield (
                    encoded.append_column(
                        "decoded", get_codec().decode(subchunk["ids"])
                    )
                    if round_trip
                    else encoded
                )

    return texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded binary" * round_trip
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column, replacing any existing one.

    The output is binary because a slice of ids may end mid-character. A null list decodes to empty bytes; a null or
    unknown id fails the job.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, TreeCodec, read_ranks(ranks_path)
    )

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


class TreeCodec:
    """BPE encoder and decoder for text columns, with bounded caches for pieces, subtrees and windows."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._shared = {token: token for token in ranks}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._piece_ids = BoundedCache(self._ids_of_piece, 96 << 20)
        self._subtrees = BoundedCache(self.reduce, 40 << 20)
        self._windows = BoundedCache(self._merge, 40 << 20)

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed_ids, offsets = flatten_text_bytes(map_words(column, self._ids_of_word))
        return pa.ListArray.from_arrays(offsets // 4, packed_ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, sizes = self._concatenate(id_lists.flatten())
        return to_binary_array(
            data,
            sizes_to_offsets(sizes)[
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode each half of ``data`` and join the results."""
        if len(data) < 2:
            return (data,) if data else ()
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        tokens, window_cache = left + right, self._windows
        if not left or not right:
            return tokens
        boundary = len(left)
        start, end = boundary - 1, boundary + 1
        window = window_cache[left[-1] + right[0]]
        if window == tokens[start:end]:
            return tokens
        while True:
            if (
                start > 0
                and window_cache[tokens[start - 1] + window[0]][-1] != window[0]
            ):
                start = max(0, 2 * start - boundary)
            elif (
                end < len(tokens)
                and window_cache[window[-1] + tokens[end]][0] != window[-1]
            ):
                end = 2 * end - boundary
            else:
                return tokens[:start] + window + tokens[end:]
            window = window_cache[b"".join(tokens[start:end])]

    def _concatenate(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` by recursive halving, returning the concatenated bytes and each token's byte length."""
        if len(ids) > _LEAF_IDS:
            halves = self._concatenate(ids[: len(ids) // 2]), self._concatenate(
                ids[len(ids) // 2 :]
            )
            return tuple(map(np.concatenate, zip(*halves, strict=True)))
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = flatten_text_bytes(tokens)
        return data, np.diff(offsets)

    def _ids_of_word(self, word: str) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self._pieces(word)))

    def _ids_of_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        ranks, size = self._ranks, len(data)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        merge_heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], starts[end] = end, 0, start
            if start > 0 and (pair := data[starts[start] : end]) in ranks:
                heappush(merge_heap, (ranks[pair], starts[start], start, end))
            if end < size and (pair := data[start : ends[end]]) in ranks:
                heappush(merge_heap, (ranks[pair], start, end, ends[end]))
        return tuple(
            self._shared[data[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        )
