"""Position-independent anchor selection for sliding windows of text.

Implements winnowing (Schleimer, Wilkerson and Aiken, 2003). A window's anchor is its leftmost
substring with the minimum hash, so identical windows always get the same anchor. Adjacent windows
usually share an anchor and are grouped into a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fieldcheck.llm.words import GOLDEN_RATIO_64, mix64

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of windows that share an anchor and start at buffer offsets in ``[start, stop)``.

    ``lead`` is the anchor's offset in a run's first window, and ``anchor`` is a hash of its bytes.
    """

    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def get_anchor_size(window_bytes: int) -> int:
    """Return the anchor size in bytes: about a third of a window, as a multiple of 8.

    This makes chance matches rare while keeping runs long.
    """
    return 8 * max(1, window_bytes // 24)


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> Iterator[AnchorRuns]:
    """Yield a buffer's anchor runs in bounded chunks, skipping windows that span multiple texts."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window_bytes + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([window_counts, lengths - window_counts]).ravel(),
    )
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_bytes - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        minimizers = _window_minimizers(words, window_bytes)
        is_valid = is_window_start[chunk_start : chunk_start + len(minimizers)]
        boundaries = (
            np.flatnonzero(
                (minimizers[1:] != minimizers[:-1]) | (is_valid[1:] != is_valid[:-1])
            )
            + 1
        )
        start = np.append(0, boundaries)
        stop = np.append(boundaries, len(minimizers))
        start, stop = start[is_valid[start]], stop[is_valid[start]]
        positions = (minimizers[start] & _POSITION_MASK).astype(np.int64)
        anchor_hashes = np.zeros(len(start), np.uint64)
        for offset in range(0, get_anchor_size(window_bytes), 8):
            anchor_hashes = mix64(anchor_hashes + words[positions + offset])
        yield AnchorRuns(
            chunk_start + start,
            chunk_start + stop,
            positions - start,
            anchor_hashes.view(np.int64),
        )


def _window_minimizers(words: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return each window's minimum candidate hash, with its position packed into the low bits."""
    num_candidates = window_bytes - get_anchor_size(window_bytes) + 1
    min_hashes = (
        words[: len(words) - get_anchor_size(window_bytes) + 8] * GOLDEN_RATIO_64
    )
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes
