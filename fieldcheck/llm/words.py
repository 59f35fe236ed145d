"""Word tokenization and n-gram hashing for batches of texts.

Words are split on ASCII whitespace. Case and punctuation are preserved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fieldcheck.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2 ** 64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that both high and low bits are well distributed."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


class Words:
    """Dictionary-encoded words: ``codes`` index into ``distinct``. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = get_lengths(words) > 0
        encoded = (
            words if is_word.all() else words.filter(is_word)
        ).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy().astype(np.intp)
        self.counts = segment_sums(is_word, lengths_to_offsets(get_lengths(word_lists)))
        self.offsets = lengths_to_offsets(self.counts)
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self._hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(
            word_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each word n-gram, and each text's offset into the hashes."""
        counts = np.maximum(self.counts - n + 1, 0)
        hashes = self._hashes
        for position in range(1, n):
            hashes = mix64(hashes[:-1]) + self._hashes[position:]
        return mix64(
            hashes[concat_ranges(self.offsets[:-1], counts)]
        ), lengths_to_offsets(counts)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, but a text with 1 to ``n - 1`` words produces a single shingle."""
        hashes, offsets = self.ngrams(n)
        is_short = (self.counts > 0) & (self.counts < n)
        starts = self.offsets[:-1][is_short]
        counts = self.counts[is_short]
        short_hashes = np.zeros(len(starts), np.uint64)
        for position in range(n - 1):
            active = counts > position
            short_hashes[active] = mix64(
                short_hashes[active] + self._hashes[starts[active] + position]
            )
        return np.insert(
            hashes, offsets[:-1][is_short], short_hashes
        ), offsets + lengths_to_offsets(is_short)
