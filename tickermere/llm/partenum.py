"""PartEnum signatures (Arasu et al., 2006): sets that meet the similarity threshold always share a signature.

Similarly sized sets that meet a Jaccard threshold differ in at most k features. The feature domain is hash-partitioned
into more than k / 2 groups, so some group contains at most one difference. Each group is split into cells, and every
subset that omits one cell is hashed to a signature. The subset that omits the difference matches in both sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tickermere.llm.arrays import mix

CELLS_PER_GROUP = 4
DIFFERENCES_PER_GROUP = 1
_SUBSETS = np.array(
    list(combinations(range(CELLS_PER_GROUP), CELLS_PER_GROUP - DIFFERENCES_PER_GROUP))
)


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a Jaccard similarity of at least ``percent``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def band(self, size: int) -> int:
        """Return the upper bound of the band containing ``size``. Similar sets fall in the same or adjacent bands."""
        upper_bound = 0
        while upper_bound < size:
            upper_bound = self.largest_partner(upper_bound + 1)
        return upper_bound

    def groups_needed(self, size: int, other_size: int) -> int:
        """Return the number of groups needed to guarantee one with at most ``DIFFERENCES_PER_GROUP`` differences."""
        max_differences = (
            (size + other_size) * (100 - self.percent) // (100 + self.percent)
        )
        return max_differences // (DIFFERENCES_PER_GROUP + 1) + 1

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty set of sorted 64-bit hashes. Matches collide in the larger set's band."""
        bands = sorted(
            {self.band(len(features)), self.band(self.largest_partner(len(features)))}
        )
        return np.concatenate(
            [
                mix(mix(self._in_band(features, band)) + np.uint64(band))
                for band in bands
            ]
        )

    def _in_band(self, features: np.ndarray, band: int) -> np.ndarray:
        """Return the signatures for one size band.

        Empty subsets are skipped because they would make unrelated sets collide; extra groups compensate for them. A
        set with too few groups free of empty subsets also emits its smallest features as signatures. If a matching set
        has enough such groups, one of them collides. Otherwise it emits its smallest features too, and similar sets
        share at least one of those.
        """
        size = len(features)
        n_groups = self.groups_needed(band, band) * 9 // 8 + 1
        cell_indices = (features % np.uint64(n_groups * CELLS_PER_GROUP)).astype(
            np.int64
        )
        cell_hashes = np.zeros(n_groups * CELLS_PER_GROUP, np.uint64)
        np.add.at(cell_hashes, cell_indices, mix(features))
        is_non_empty = (
            np.bincount(cell_indices, minlength=len(cell_hashes))
            .reshape(n_groups, -1)[:, _SUBSETS]
            .any(axis=2)
        )
        subset_hashes = cell_hashes.reshape(n_groups, -1)[:, _SUBSETS].sum(axis=2)
        signatures = subset_hashes[is_non_empty] + np.flatnonzero(is_non_empty).astype(
            np.uint64
        )
        if is_non_empty.all(axis=1).sum() >= self.groups_needed(
            size, min(band, self.largest_partner(size))
        ):
            return signatures
        return np.append(signatures, features[: size * (100 - self.percent) // 100 + 1])
