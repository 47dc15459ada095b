"""Text fingerprinting with locally consistent parsing (Mehlhorn et al., 1997).

The bytes of a text are merged into phrases, level by level, until a single root phrase remains. Deterministic coin
tossing (Cole and Vishkin, 1986) makes each boundary depend on only a few neighbours. Identical substrings therefore
parse the same way at any position, except near their edges, and their inner phrases get the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermere.functions.sql_text import quoted
from tickermere.llm.arrays import (
    GOLDEN,
    flatten,
    to_list_array,
    mix,
    row_indices_at,
    run_starts,
    sorted_distinct,
)
from tickermere.llm.tasks import text_bytes, with_arrow_columns

SKETCH_SIZE = 64
MIN_PHRASE_BYTES = 8
SLICE_BYTES = 1 << 20
# Successive rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4


@dataclass(frozen=True)
class ParseLevel:
    """One parse level of a text batch: phrase hashes (``names``), start offsets and start-of-text flags (``opens``)."""

    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    def fold_runs(self) -> tuple[ParseLevel, np.ndarray]:
        """Merge runs of equal hashes so that adjacent phrases differ. Return the new level and the run lengths."""
        first_indices = np.flatnonzero(
            self.opens | (self.names != np.roll(self.names, 1))
        )
        sizes = np.diff(first_indices, append=len(self.names))
        hashes = self.names[first_indices]
        runs = np.flatnonzero(sizes > 1)
        hashes[runs] = mix(hashes[runs] ^ mix(-sizes[runs]))
        return (
            ParseLevel(hashes, self.starts[first_indices], self.opens[first_indices]),
            sizes,
        )

    def fold_blocks(self) -> tuple[ParseLevel, np.ndarray]:
        """Merge phrases into blocks of at least two, starting a block at each local maximum of the colouring."""
        colours = self.names
        for _ in range(_COIN_TOSS_ROUNDS):
            colours = _deterministic_coin_toss(colours, self.opens)
        is_local_max = (colours > np.roll(colours, 1)) & (
            colours > np.roll(colours, -1)
        )
        first_indices = np.flatnonzero(
            self.opens
            | (is_local_max & ~np.roll(self.opens, 1) & ~np.roll(self.opens, -1))
        )
        sizes = np.diff(first_indices, append=len(self.names))
        hashes = self.names[first_indices]
        active = np.arange(len(first_indices))
        for position in range(1, sizes.max(initial=0)):
            active = active[sizes[active] > position]
            hashes[active] = mix(
                hashes[active] * GOLDEN + self.names[first_indices[active] + position]
            )
        return (
            ParseLevel(hashes, self.starts[first_indices], self.opens[first_indices]),
            sizes,
        )


def _deterministic_coin_toss(
    colours: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Recolour by the index and value of the lowest bit that differs from the left neighbour; neighbours stay distinct."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[is_text_start] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)


def _iter_levels(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[ParseLevel, np.ndarray]]:
    """Yield each level and a mask of its newly merged phrases, from single bytes to one root per non-empty text."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    level = ParseLevel(
        mix(np.arange(256))[data], np.arange(len(data)), is_text_start[:-1]
    )
    yield level, np.zeros(len(data), bool)
    while not level.opens.all():
        for merge in (ParseLevel.fold_runs, ParseLevel.fold_blocks):
            level, sizes = merge(level)
            yield level, sizes > 1


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the root hash of each text (0 if empty) and the hashes, start offsets and end offsets of the phrases.

    Phrases shorter than ``MIN_PHRASE_BYTES`` are omitted.
    """
    phrases_by_level = []
    for level, merged in _iter_levels(data, offsets):
        merged = np.flatnonzero(merged)
        starts = level.starts[merged]
        ends = np.append(level.starts, len(data))[merged + 1]
        is_long_enough = ends - starts >= MIN_PHRASE_BYTES
        phrases_by_level.append(
            (
                level.names[merged[is_long_enough]],
                starts[is_long_enough],
                ends[is_long_enough],
            )
        )
    root_hashes = np.zeros(len(offsets) - 1, np.uint64)
    root_hashes[np.diff(offsets) > 0] = level.names
    return root_hashes, *map(np.concatenate, zip(*phrases_by_level))


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """Return ``root_hash:sketch`` per text. The sketch is its ``SKETCH_SIZE`` smallest phrase hashes, dot-separated."""
    data, offsets = flatten(texts)
    root_hashes, phrase_hashes, starts, _ = parse_phrases(data, offsets)
    text_indices = np.append(
        row_indices_at(offsets, starts), np.arange(len(texts))
    ).astype(np.uint64)
    keys = np.sort(text_indices << 32 | np.append(phrase_hashes, root_hashes) >> 32)
    # Treat each occurrence of a phrase as a distinct element, so repetitive passages are weighted by their length.
    first_indices = run_starts(keys)
    occurrence = np.arange(len(keys)) - np.repeat(
        first_indices, np.diff(first_indices, append=len(keys))
    )
    keys = sorted_distinct(
        keys >> 32 << 32 | mix(keys << 32 | occurrence.astype(np.uint64)) >> 32
    )
    hash_offsets = np.searchsorted(
        keys >> 32, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    hashes = keys.astype(">u4")
    return [
        f"{root_hash:016x}:{hashes[start:end][:SKETCH_SIZE].tobytes().hex('.', 4)}"
        for root_hash, start, end in zip(
            root_hashes.tolist(), hash_offsets, hash_offsets[1:]
        )
    ]


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a fingerprint column for each text column without a shuffle. Defaults to ``{"text": "fingerprint"}``.

    Identical texts have identical fingerprints, and null is treated as empty text. Compare fingerprints with
    ``estimate_jaccard_similarity``.
    """
    columns = columns or {"text": "fingerprint"}

    def fingerprint_batch(*texts: pa.Array) -> list[pa.Array]:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        fingerprints = pa.array(compute_fingerprints(encoded.dictionary)).take(
            encoded.indices
        )
        return [
            fingerprints.slice(i * len(column), len(column))
            for i, column in enumerate(texts)
        ]

    schema = ", ".join(f"{quoted(name)} string" for name in columns.values())
    return with_arrow_columns(
        df, list(map(text_bytes, columns)), fingerprint_batch, schema, SLICE_BYTES
    )


def with_phrases(documents: DataFrame) -> DataFrame:
    """Add a ``phrases`` column with the hash (``name``) and byte offsets (``start``, ``end``) of each phrase.

    Matching hashes indicate identical bytes.
    """

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten(texts)
        _, *phrase_arrays = parse_phrases(data, offsets)
        hashes, starts, ends = (
            column[np.argsort(phrase_arrays[1], kind="stable")]
            for column in phrase_arrays
        )
        text_starts = offsets[row_indices_at(offsets, starts)]
        columns = [hashes.view(np.int64), starts - text_starts, ends - text_starts]
        phrases = pa.StructArray.from_arrays(columns, ["name", "start", "end"])
        return [to_list_array(phrases, np.searchsorted(starts, offsets))]

    schema = "phrases array<struct<name: bigint, start: bigint, end: bigint>>"
    return with_arrow_columns(
        documents, [text_bytes()], parse_batch, schema, SLICE_BYTES
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Identical texts score 1."""
    left_sketch, right_sketch = (
        F.split(F.substring_index(column, ":", -1), r"\.") for column in (left, right)
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    return F.size(
        F.array_intersect(union_sketch, F.array_intersect(left_sketch, right_sketch))
    ) / F.size(union_sketch)
