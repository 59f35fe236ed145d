"""Sequence tagging of full texts with sliding-window inference and Viterbi decoding.

Each character is scored in the window where it has at least ``MARGIN`` characters of context on
both sides. The scores from a text's windows are then decoded as one sequence, so spans that cross
a window boundary stay intact and overlapping windows cannot produce conflicting tags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fieldcheck.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    sorted_distinct,
)
from fieldcheck.llm.pii.network import NUM_TAGS, Network, classify_chars

WINDOW = 512
MARGIN = 32

_WINDOW_STRIDE = WINDOW - 2 * MARGIN
_WINDOWS_PER_BATCH = 768
_CHARS_PER_SEARCH = 1 << 19


def tag(network: Network, texts: pa.Array) -> dict[int, np.ndarray]:
    """Return the most likely character tags for each text with a span, keyed by row index."""
    data, _ = flatten_bytes(texts)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
    # Right-pad each text to a whole number of windows so its tags never depend on adjacent rows.
    padded_lengths = np.where(
        lengths > 0, -(-(lengths + MARGIN) // _WINDOW_STRIDE) * _WINDOW_STRIDE, 0
    )
    offsets = lengths_to_offsets(padded_lengths)
    if not offsets[-1]:
        return {}
    is_text = np.repeat(
        np.tile([True, False], len(padded_lengths)),
        np.c_[lengths, padded_lengths - lengths].ravel(),
    )
    classes = np.zeros(offsets[-1] + 2 * MARGIN, np.uint8)
    classes[MARGIN:-MARGIN][is_text] = classify_chars(data[data & 0xC0 != 0x80])
    windows = sliding_window_view(classes, WINDOW)[::_WINDOW_STRIDE]

    tags = np.zeros(offsets[-1], np.uint8)
    boundaries = np.flatnonzero(
        np.diff(_may_be_tagged(network, windows) & is_text, prepend=False)
    )
    run_starts = boundaries[::2]
    run_lengths = boundaries[1::2] - boundaries[::2]
    for batch in iter_batch_slices(run_lengths, _CHARS_PER_SEARCH):
        positions = concat_ranges(run_starts[batch], run_lengths[batch])
        window_ids = sorted_distinct(positions // _WINDOW_STRIDE)
        scores = np.concatenate(
            [*_iter_window_emissions(network, windows[window_ids])], axis=2
        )
        scores = scores[
            positions % _WINDOW_STRIDE,
            :,
            np.searchsorted(window_ids, positions // _WINDOW_STRIDE),
        ]
        tags[positions] = viterbi(scores, run_lengths[batch], network.transitions)
    rows = sorted_distinct(
        np.searchsorted(offsets, np.flatnonzero(tags), side="right") - 1
    )
    return {
        row: tags[offsets[row] : offsets[row] + lengths[row]] for row in rows.tolist()
    }


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences, each bounded by untagged characters.

    ``scores`` has shape (character, tag). Sequences are decoded as one batch, sorted longest first.
    """
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    best_scores = np.full((len(order), NUM_TAGS), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, count in enumerate(active_counts):
        candidates = best_scores[:count, None, :] + transitions.T
        backpointers[starts[:count] + step] = candidates.argmax(axis=2)
        best_scores[:count] = candidates.max(axis=2) + scores[starts[:count] + step]
    tags = np.empty(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = starts[: active_counts[step]] + step
        tags[positions] = current_tags[: len(positions)]
        current_tags[: len(positions)] = backpointers[positions, tags[positions]]
    return tags


def _iter_window_emissions(
    network: Network, windows: np.ndarray
) -> Iterator[np.ndarray]:
    for batch in np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH)):
        yield network.emissions(np.ascontiguousarray(batch.T))[MARGIN:-MARGIN]


def _may_be_tagged(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return a pruning mask that is False where the Viterbi path is provably untagged.

    A tagged run on the best path scores at least as high as the same characters untagged, or the
    path would not be optimal. A character can therefore be skipped if every interval containing it
    has a negative gain, even with the best tag and the best transition at every step.
    """
    transition_gains = network.transitions - network.transitions[0, 0]
    entry_gain = transition_gains[:, 1:].max(axis=0)[:, None]
    exit_gain = transition_gains[1:, 0].max()
    gains = [
        ((scores[:, 1:] + entry_gain).max(axis=1) - scores[:, 0]).T.ravel()
        for scores in _iter_window_emissions(network, windows)
    ]
    max_ending_here = list(_max_subarray_sums(gains))
    max_starting_here = _max_subarray_sums([gain[::-1] for gain in reversed(gains)])
    parts = zip(reversed(gains), reversed(max_ending_here), max_starting_here)
    # Allow a small tolerance on the bound for floating-point error.
    masks = [
        left + right[::-1] - gain + exit_gain > -0.01 for gain, left, right in parts
    ]
    return np.concatenate(masks[::-1])


def _max_subarray_sums(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the maximum subarray sum ending at each element of a chunked sequence."""
    carry = 0.0
    for part in parts:
        sums = np.cumsum(part, dtype=np.float64)
        min_prefix_sums = np.minimum.accumulate(np.append(-carry, sums[:-1]))
        sums -= min_prefix_sums
        carry = max(sums[-1], 0.0)
        yield sums.astype(np.float32)
