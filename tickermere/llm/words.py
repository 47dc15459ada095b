"""Word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickermere.llm.arrays import (
    GOLDEN,
    to_binary_array,
    flatten,
    sizes_to_offsets,
    find_true_runs,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts.

    Word ``i`` is ``spellings[codes[i]]`` and spans byte offsets ``starts[i]`` to ``ends[i]`` in the batch.
    """

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        """Lowercase A-Z and extract words as maximal runs of the bytes marked in ``word_byte_table``."""
        data, offsets = flatten(texts)
        lowercased = data.tobytes().lower()
        is_word_byte = np.frombuffer(lowercased.translate(word_byte_table), bool)
        starts, ends = find_true_runs(is_word_byte, offsets)
        words = to_binary_array(
            np.frombuffer(lowercased, np.uint8)[is_word_byte],
            sizes_to_offsets(ends - starts),
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``window_size`` words along the last axis."""
    num_windows = max(word_hashes.shape[-1] - window_size + 1, 0)
    result = word_hashes[..., :num_windows].copy()
    for offset in range(1, window_size):
        result *= GOLDEN
        result ^= result >> 29
        result += word_hashes[..., offset : offset + num_windows]
    return result
