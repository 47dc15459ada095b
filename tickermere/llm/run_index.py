"""A run-length Burrows-Wheeler index with the suffix array sampled at run boundaries (Gagie et al., 2020).

Within a run, adjacent suffixes remain adjacent when both are extended to the left. The samples are therefore enough to
recover each suffix's predecessor and longest common prefix (LCP) length, in text order, without the full suffix array.
Repetitive text has few runs, and characters are compared only at the start of a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickermere.llm.arrays import run_starts

POSITIONS_PER_STEP = 1 << 18
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def concatenate_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate texts into one symbol array, with a separator after each and a final sentinel that sorts first."""
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    return np.append(symbols, np.uint16(_END))


def _suffix_sort_keys(text: np.ndarray) -> np.ndarray:
    """Pack the first few symbols of each suffix into an order-preserving integer key."""
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + len(text)]
    return keys


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    keys = _suffix_sort_keys(text)
    suffixes = np.argsort(keys).astype(np.int32)
    keys, tied = keys[suffixes], suffixes
    rows = np.arange(len(text), dtype=np.int32)
    ranks = np.empty(len(text), np.int32)
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = groups = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = groups[unresolved].astype(np.int64) << 32 | ranks[tied + prefix_length]
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        suffixes[rows] = tied
        prefix_length *= 2
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes, comparing packed keys first and then single symbols."""
    lengths = np.zeros(len(left), np.int32)
    for units, stride in ((_suffix_sort_keys(text), _SYMBOLS_PER_KEY), (text, 1)):
        active = np.arange(len(left))
        while len(active):
            active = active[
                units[left[active] + lengths[active]]
                == units[right[active] + lengths[active]]
            ]
            lengths[active] += stride
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform: each run's symbol, length, and first and last suffix."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> RunLengthIndex:
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        starts = run_starts(bwt)
        lengths = np.diff(starts, append=len(text))
        return cls(
            bwt[starts], lengths, suffixes[starts], suffixes[starts + lengths - 1]
        )

    def matching_statistics(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each position of the indexed text with its longest match among lexicographically smaller suffixes.

        Each batch holds positions, match positions and match lengths. The first suffix of a run matches the last
        suffix of the previous run. Every other suffix continues the previous position's match, one symbol shorter.
        """
        order = np.argsort(self.first_suffixes)
        samples = self.first_suffixes[order]
        predecessors = self.last_suffixes[order - 1]
        lcp_lengths = _common_prefix_lengths(text, samples, predecessors)
        size = self.lengths.sum()
        for start in range(0, size, POSITIONS_PER_STEP):
            positions = np.arange(
                start, min(start + POSITIONS_PER_STEP, size), dtype=np.int32
            )
            sample_indices = np.searchsorted(samples, positions, "right") - 1
            distances = positions - samples[sample_indices]
            yield positions, predecessors[sample_indices] + distances, lcp_lengths[
                sample_indices
            ] - distances

    def first_occurrences(self, text: np.ndarray, length: int) -> np.ndarray:
        """Return, for each position, the earliest position at which the same ``length`` symbols occur.

        Matches of at least ``length`` link all occurrences of a substring into a chain, resolved by pointer jumping.
        """
        positions = np.arange(len(text), dtype=np.int32)
        roots = positions.copy()
        for batch_positions, predecessors, lcp_lengths in self.matching_statistics(
            text
        ):
            roots[batch_positions] = np.where(
                lcp_lengths >= length, predecessors, batch_positions
            )
        active = np.flatnonzero(roots != positions)
        while len(active):
            parents = roots[active]
            roots[active] = grandparents = roots[parents]
            active = active[grandparents != parents]
        min_positions = positions.copy()
        np.minimum.at(min_positions, roots, positions)
        return min_positions[roots]
