"""Load byte-level BPE vocabularies and pre-tokenize text into pieces that are encoded independently."""

import base64
import json
import os
from collections.abc import Callable, Sized
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from reelkin.llm.arrays import to_binary_array, flatten_text_bytes

# The pre-tokenization regex used to train byte-level BPE vocabularies in the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per batch. Words are deduplicated within each batch.
WORD_BATCH_BYTES = 8 << 20

_ENTRY_BYTES = 160


class BoundedCache(dict):
    """A memoization cache that is cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(self, func: Callable, max_bytes: int = 32 << 20):
        super().__init__()
        self._compute = func
        self._max_bytes = max_bytes
        self._free = max_bytes

    def __missing__(self, key: Sized) -> object:
        value = self._compute(key)
        if self._free < 0:
            self.clear()
            self._free = self._max_bytes
        self._free -= _ENTRY_BYTES + 4 * len(key)
        self[key] = value
        return value


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *vocabulary: object
) -> Callable[[], Tool]:
    """Broadcast a vocabulary and return a getter that calls ``factory`` on it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(*broadcast.value["vocabulary"])
        return broadcast.value["tool"]

    return get_or_create


def map_words(texts: pa.Array, func: Callable[[str], bytes]) -> pa.Array:
    """Apply ``func`` once per distinct word, in sorted order, and concatenate the results for each text's words.

    A word starts at each space that is guaranteed not to follow whitespace. No ``SPLIT_PATTERN`` match crosses such a
    boundary.
    """
    data, text_offsets = flatten_text_bytes(texts)
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    follows_word = (
        (data[spaces - 1] > ord(" "))
        & (data[spaces - 2] != 0xC2)
        & (data[spaces - 3] - np.uint8(0xE1) > 2)
    )
    word_offsets = np.sort(np.concatenate([text_offsets, spaces[follows_word]]))
    words = to_binary_array(data, word_offsets).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    results = pa.array(
        map(func, words.dictionary.take(order).cast(pa.string()).to_numpy(False)),
        pa.binary(),
    )
    result_bytes, result_offsets = flatten_text_bytes(
        results.take(np.argsort(order)).take(words.indices)
    )
    return to_binary_array(
        result_bytes, result_offsets[np.searchsorted(word_offsets, text_offsets)]
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single byte has no rank."
        )
    return ranks


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read the merges, in priority order, and the special tokens from a byte-level BPE tokenizer's JSON file."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("ignore_merges"),
    ]
    unsupported_options += [
        token.get(option)
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    ]
    unsupported_options += [" " in token["content"] for token in added_tokens]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # This format stores printable Latin-1 bytes as is and maps the other bytes to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)).difference(printable)), 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in added_tokens]
