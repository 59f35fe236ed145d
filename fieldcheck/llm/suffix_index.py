"""An incremental index of suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each new batch of suffixes is sorted into its own suffix array and merge-scanned against every
existing level. Levels of equal rank are then merged, like carries in a binary counter, so there
are O(log n) levels and each suffix is merged O(log n) times. Suffixes are compared up to a fixed
depth, and duplicates are stored only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HEAD_BYTES = 8


@dataclass(frozen=True)
class SuffixArray:
    """Text positions in suffix order (``starts``) and each suffix's integer prefix (``heads``)."""

    starts: np.ndarray
    heads: np.ndarray

    def without(self, drop_mask: np.ndarray) -> SuffixArray:
        return SuffixArray(self.starts[~drop_mask], self.heads[~drop_mask])


class SuffixIndex:
    """Finds indexed suffixes of a text that share their first ``depth`` bytes with another.

    ``levels`` holds at most one suffix array per rank; rank ``r`` covers ``2 ** r`` batches.
    ``is_repeated`` flags each text position for which a match was found.
    """

    def __init__(self, text: np.ndarray, depth: int):
        num_suffixes = len(text) - depth + 1
        self._suffixes = np.ndarray(num_suffixes, f"S{depth}", text, strides=1)
        self._heads = np.ndarray(num_suffixes, f">u{HEAD_BYTES}", text, strides=1)
        self.levels: dict[int, SuffixArray] = {}
        self.is_repeated = np.zeros(len(text), bool)

    def add(self, starts: np.ndarray) -> None:
        """Index a batch of new positions. Each suffix must be at least ``depth`` bytes long."""
        batch = self._sort(starts)
        for level in self.levels.values():
            positions, is_found = self._scan(batch, level)
            self.is_repeated[batch.starts[is_found]] = True
            self.is_repeated[level.starts[positions[is_found]]] = True
            batch = batch.without(is_found)
        rank = 0
        while rank in self.levels:
            batch = self._merge(batch, self.levels.pop(rank))
            rank += 1
        self.levels[rank] = batch

    def _sort(self, starts: np.ndarray) -> SuffixArray:
        """Build the suffix array for one batch. Duplicates are flagged and stored once."""
        prefixes = self._heads[starts].astype(np.uint64)
        order = np.argsort(prefixes)
        starts, prefixes = starts[order], prefixes[order]
        is_tied = np.zeros(len(starts), bool)
        is_tied[1:] = prefixes[1:] == prefixes[:-1]
        tied = np.flatnonzero(is_tied | np.roll(is_tied, -1))
        starts[tied] = starts[
            tied[np.argsort(self._suffixes[starts[tied]], kind="stable")]
        ]
        suffixes = self._suffixes[starts[tied]]
        duplicates = tied[1:][suffixes[1:] == suffixes[:-1]]
        self.is_repeated[starts[duplicates]] = self.is_repeated[
            starts[duplicates - 1]
        ] = True
        return SuffixArray(
            np.delete(starts, duplicates), np.delete(prefixes, duplicates)
        )

    def _scan(
        self, batch: SuffixArray, level: SuffixArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each batch suffix's insertion point in ``level`` and whether it is already there.

        One pass over the sorted prefixes resolves most; ties use a vectorised binary search.
        """
        low, high = (
            np.searchsorted(level.heads, batch.heads, side)
            for side in ("left", "right")
        )
        is_found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            order = self._compare(batch.starts[active], level.starts[middle])
            is_found[active[order == 0]] = True
            low[active] = np.where(order >= 0, middle + order, low[active])
            high[active] = np.where(order <= 0, middle, high[active])
            active = active[low[active] < high[active]]
        return low, is_found

    def _merge(self, batch: SuffixArray, level: SuffixArray) -> SuffixArray:
        positions, _ = self._scan(batch, level)
        is_new = np.zeros(len(positions) + len(level.starts), bool)
        is_new[positions + np.arange(len(positions))] = True
        starts = np.empty(len(is_new), np.int64)
        prefixes = np.empty(len(is_new), np.uint64)
        for source, indices in (
            (batch, np.flatnonzero(is_new)),
            (level, np.flatnonzero(~is_new)),
        ):
            starts[indices], prefixes[indices] = source.starts, source.heads
        return SuffixArray(starts, prefixes)

    def _compare(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        chunk_size: int = 1 << 12,
    ) -> np.ndarray:
        """Compare suffix pairs, returning -1, 0 or 1. Copies them in chunks that fit in cache."""
        order = np.empty(len(left_starts), np.int8)
        for offset in range(0, len(left_starts), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            left = self._suffixes[left_starts[chunk]]
            right = self._suffixes[right_starts[chunk]]
            order[chunk] = (left > right).view(np.int8) - (left < right).view(np.int8)
        return order
