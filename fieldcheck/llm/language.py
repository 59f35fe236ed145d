"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel of two texts counts their shared byte n-grams of all lengths up
to ``longest``, normalised so that a text's kernel with itself is 1. A one-vs-rest kernel ridge
regression is fitted per language. The Nystrom method restricts the regressions to a few landmark
texts: ``(K'K + ridge * L) alpha = K'Y``, where ``K`` is the kernel matrix between examples and
landmarks, and ``L`` is the kernel matrix of the landmarks.

With presence matrices ``P`` for a batch and ``Q`` for the landmarks, the batch's scores are
``(P Q') alpha``. They are computed as ``P (Q' alpha)``, so more landmarks add no scoring cost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.text import matches
from fieldcheck.llm.batches import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    cache_per_worker,
    sorted_distinct,
    with_arrow_columns,
)
from fieldcheck.llm.sampling import distinct_sample
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet

_LETTER = r"\p{L}"

UNDETERMINED = "und"
HAS_LETTER = matches("text", _LETTER)

# N-grams are hashed to this many bits; the rest of a 32-bit key holds the text's index in its batch.
_NGRAM_HASH_BITS = 22
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BATCH_LIMITS = {"piece_size": 1 << 17, "piece_rows": 128}


@dataclass(frozen=True)
class LanguageModel:
    """The landmarks' hashed n-gram vocabulary, with one weight per n-gram and language."""

    languages: tuple[str, ...]
    longest: int
    grams: np.ndarray
    weights: np.ndarray


def train(
    labelled: DataFrame,
    *,
    max_examples: int = 12_000,
    landmarks: int = 384,
    longest: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most ``max_examples`` distinct rows of ``text`` and ``lang``.

    Examples and landmarks are stratified equally by language. Rows with a null ``lang`` or no
    letters are ignored. If no rows remain, the model predicts undetermined for every text.
    """
    training_rows = labelled.filter("lang IS NOT NULL").select(
        F.col("lang").alias("stratum"), "text"
    )
    language_count = max(1, training_rows.select("stratum").distinct().count())
    if language_count > max_examples:
        raise ValueError(f"{language_count} languages need at least as many examples")
    max_per_language = max_examples // language_count
    examples = checkpoint_to_parquet(
        distinct_sample(training_rows, max_per_language, seed, usable=HAS_LETTER)
    )
    if examples.isEmpty():
        return LanguageModel(
            (), longest, np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        )

    landmark_rows = examples.orderBy("place", "stratum").limit(landmarks)
    _, landmark_ngrams = _collect_example_features(
        landmark_rows, lambda texts: to_list_array(*hash_ngrams(texts, longest)), "int"
    )
    kernel = _LandmarkKernel(*flatten_lists(landmark_ngrams), longest)
    labels, kernel_matrix = _collect_example_features(examples, kernel, "float")
    kernel_matrix = (
        flatten_lists(kernel_matrix)[0]
        .reshape(len(labels), len(landmark_ngrams))
        .astype(np.float64)
    )

    languages = sorted(set(labels))
    one_hot_labels = np.array(labels)[:, None] == np.array(languages)
    normal_matrix = (
        kernel_matrix.T @ kernel_matrix + ridge * kernel_matrix[: len(landmark_ngrams)]
    )
    alpha = np.linalg.lstsq(
        normal_matrix, kernel_matrix.T @ one_hot_labels, rcond=1e-12
    )[0]
    return LanguageModel(tuple(languages), longest, kernel.grams, kernel.fold(alpha))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

    Predictions use the full ``text`` and no other column. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first
    language in code point order. All rows are preserved, including duplicates, and empty input
    produces empty output. Existing columns with these names are replaced; all others pass through.
    """
    get_vectorizer = cache_per_worker(
        docs.sparkSession, partial(_PresenceVectorizer, model.grams, model.longest)
    )
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> tuple:
        columns, matrix = get_vectorizer()(texts)
        scores = matrix @ weights.value[columns]
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        scores[~has_letter.to_numpy(zero_copy_only=False)] = -np.inf
        scores = np.column_stack(
            [scores, np.full(len(texts), np.finfo(np.float32).min)]
        )
        return labels[scores.argmax(axis=1)], scores.max(axis=1).clip(0, 1).astype(
            float
        )

    return with_arrow_columns(
        docs, predict_batch, "lang_pred string, score double", "text", **_BATCH_LIMITS
    )


def hash_ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of each lower-cased text, as flat values and offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    text_keys = np.arange(len(offsets), dtype=np.uint32) << _NGRAM_HASH_BITS
    keys = np.zeros(0, np.uint32)
    for start in range(0, len(data), _BATCH_LIMITS["piece_size"]):
        chunk = data[start : start + _BATCH_LIMITS["piece_size"] + longest - 1].astype(
            np.uint32
        )
        byte_text_keys = np.repeat(
            text_keys[:-1], np.diff(offsets.clip(start, start + len(chunk)))
        )
        hashes = np.ones(len(chunk) + 1, np.uint32)
        key_arrays = [keys]
        for end_offset in range(min(longest, len(chunk))):
            hashes = (hashes[:-1] + chunk[end_offset:]) * _HASH_FACTOR
            hashes ^= hashes >> 15
            start_keys = byte_text_keys[: len(hashes)]
            key_arrays.append(
                (start_keys | hashes >> (32 - _NGRAM_HASH_BITS))[
                    start_keys == byte_text_keys[end_offset:]
                ]
            )
        keys = sorted_distinct(np.concatenate(key_arrays))
    return (keys & (1 << _NGRAM_HASH_BITS) - 1).astype(np.int32), np.searchsorted(
        keys, text_keys
    )


class _PresenceVectorizer:
    """Builds a batch's presence matrix over an n-gram vocabulary, normalised to unit self-kernel."""

    def __init__(self, vocabulary: np.ndarray, longest: int):
        self._longest = longest
        self._unknown = len(vocabulary)
        self._column_of = np.full(1 << _NGRAM_HASH_BITS, self._unknown, np.int32)
        self._column_of[vocabulary] = np.arange(len(vocabulary))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices present in the batch and their presence matrix columns."""
        ngrams, offsets = hash_ngrams(texts, self._longest)
        columns = self._column_of.take(ngrams)
        ngram_counts = np.diff(offsets)
        is_used = np.zeros(self._unknown + 1, bool)
        is_used[columns] = is_used[self._unknown] = True
        used_columns = np.flatnonzero(is_used)
        matrix = np.zeros((len(texts), len(used_columns)))
        flat_indices = offsets_to_segment_ids(offsets) * len(used_columns) + (
            np.cumsum(is_used) - 1
        ).take(columns)
        matrix.ravel()[flat_indices] = np.repeat(
            np.maximum(ngram_counts, 1) ** -0.5, ngram_counts
        )
        return used_columns[:-1], matrix[:, :-1]


class _LandmarkKernel:
    """Computes text-to-landmark kernels from a bit-packed landmark presence matrix."""

    _GRAMS_PER_PRODUCT = 1 << 13

    def __init__(self, ngrams: np.ndarray, offsets: np.ndarray, longest: int):
        self.grams = sorted_distinct(ngrams)
        self._scales = np.diff(offsets) ** -0.5
        self._bits = np.zeros((len(self.grams), len(self._scales) // 8 + 1), np.uint8)
        for landmark, landmark_ngrams in enumerate(np.split(ngrams, offsets[1:-1])):
            self._bits[np.searchsorted(self.grams, landmark_ngrams), landmark // 8] |= (
                0x80 >> landmark % 8
            )
        self._longest, self._presence = longest, None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._presence = self._presence or _PresenceVectorizer(
            self.grams, self._longest
        )
        columns, matrix = self._presence(texts)
        kernel_matrix = np.zeros((len(texts), len(self._scales)))
        for chunk in self._chunks(len(columns)):
            kernel_matrix += matrix[:, chunk].astype(np.float32) @ self._holds(
                columns[chunk]
            )
        offsets = np.arange(len(texts) + 1) * len(self._scales)
        return to_list_array(
            (kernel_matrix * self._scales).astype(np.float32).ravel(), offsets
        )

    def fold(self, alpha: np.ndarray) -> np.ndarray:
        """Convert per-landmark (dual) weights to equivalent per-n-gram (primal) weights."""
        scaled_alpha = alpha * self._scales[:, None]
        weight_chunks = [
            self._holds(chunk) @ scaled_alpha for chunk in self._chunks(len(self.grams))
        ]
        return np.concatenate(weight_chunks, dtype=np.float32)

    def _holds(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._scales)).astype(
            np.float32
        )

    def _chunks(self, count: int) -> list[slice]:
        chunk_size = self._GRAMS_PER_PRODUCT
        return [
            slice(start, start + chunk_size) for start in range(0, count, chunk_size)
        ]


def _collect_example_features(
    examples: DataFrame, feature_fn: Callable[[pa.Array], pa.Array], element_type: str
) -> tuple[list[str], pa.Array]:
    """Collect each example's language label and text features to the driver, landmarks first."""
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partitioned = examples.repartition(num_partitions, "place").sortWithinPartitions(
        "stratum", "place"
    )
    schema = f"computed array<{element_type}>"
    features = with_arrow_columns(
        partitioned, lambda texts: (feature_fn(texts),), schema, "text", **_BATCH_LIMITS
    )
    table = features.drop("text").toArrow()
    table = table.sort_by([("place", "ascending"), ("stratum", "ascending")])
    return table["stratum"].to_pylist(), table["computed"].combine_chunks()
