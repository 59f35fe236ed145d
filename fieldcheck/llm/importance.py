"""Selection of documents similar to a target corpus by importance resampling (Xie et al., 2023).

Word unigrams and bigrams are hashed into buckets, and two multinomial models are fitted to the bucket
counts: one on target text, one on raw text. A document's importance weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log ratios and taking the top k samples k
documents without replacement, in proportion to their weights.

That ratio scores a text as a whole, so a mostly clean page can score well despite a few toxic
phrases. Given examples of such unwanted text, the same counts also yield *markers*: the few buckets
that strongly indicate unwanted text and rarely occur in harmless text. Texts flagged by these
markers can be excluded from sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.llm.batches import (
    get_lengths,
    limit_arrow_batch_size,
    offsets_to_segment_ids,
    iter_batch_slices,
    sorted_distinct,
    segment_sums,
    with_arrow_columns,
)
from fieldcheck.llm.words import Words
from fieldcheck.operators.ranking import with_running_total

NOT_FLAGGED = "marker_excess <= 0"

_TEXT_BYTES_PER_CALL = 2 << 20
# Maximum buckets each unwanted text votes for, and minimum votes for a bucket to become a marker.
_VOTES_PER_TEXT = 3

# (hashes, per-text offsets) for unigrams, then for bigrams.
_NGrams = list[tuple[np.ndarray, np.ndarray]]


def fit(
    raw_df: DataFrame,
    target_df: DataFrame,
    *,
    bucket_bits: int = 18,
    smoothing: float = 16.0,
) -> np.ndarray:
    """Fit the target and raw models on ``text`` and return each bucket's target-to-raw log ratio.

    Raw counts are scaled to the target total, and ``smoothing`` is added to every bucket of both.
    Rare buckets therefore carry little weight, and an empty target gives all zeros. Null texts are
    treated as empty, and duplicate rows are each counted.
    """
    limit_arrow_batch_size(raw_df.sparkSession)
    raw_counts, target_counts = (
        _bucket_counts(df, bucket_bits) for df in (raw_df, target_df)
    )
    scaled_raw_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + smoothing) / (scaled_raw_counts + smoothing))


def fit_markers(
    unwanted_df: DataFrame,
    harmless_df: DataFrame,
    *,
    bucket_bits: int = 20,
    min_ratio: float = 50.0,
) -> np.ndarray:
    """Return the unwanted-to-harmless log ratio for marker buckets, and 0 for all other buckets.

    A bucket is a candidate if it is more than ``min_ratio`` times as frequent in unwanted text and
    the difference is significant given the number of buckets. Each unwanted text then votes only for
    its top candidates, so a heavily duplicated text cannot turn all its words into markers. If either
    DataFrame has no words, there are no markers.
    """
    limit_arrow_batch_size(unwanted_df.sparkSession)
    counts = np.stack(
        [_bucket_counts(df, bucket_bits) for df in (unwanted_df, harmless_df)]
    )
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(1 << bucket_bits, np.float32)
    proportions = totals / totals.sum()
    ratios = np.divide(*(counts / proportions + 1))
    expected = np.maximum(counts.sum(axis=0), 1) * proportions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    is_candidate = (ratios > min_ratio) & (
        log_likelihood_ratio > np.log(1 << bucket_bits)
    )
    weights = np.float32(np.log(ratios) * is_candidate)
    broadcast = unwanted_df.sparkSession.sparkContext.broadcast(weights)
    votes = _count_selected_buckets(
        unwanted_df,
        len(weights),
        lambda ngrams: _top_candidate_buckets(broadcast.value, ngrams),
    )
    return weights * (votes >= _VOTES_PER_TEXT)


def score(
    docs_df: DataFrame, log_ratios: np.ndarray, markers: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_words``, ``log_importance`` and ``marker_excess``, computed over the full ``text``.

    ``marker_excess`` is the sum of the text's marker log ratios minus the log of its n-gram count,
    since longer texts hit more buckets by chance. A positive value flags the text as unwanted. Both
    scores are null for texts with no words.

    All rows are preserved, including duplicates, and empty input produces empty output. Other columns
    pass through, unless replaced by an output column of the same name.
    """
    weight_tables = log_ratios, np.zeros(2) if markers is None else markers
    broadcast = docs_df.sparkSession.sparkContext.broadcast(weight_tables)

    def score_batch(texts: pa.Array) -> tuple:
        words = Words(texts)
        ngrams = _extract_ngrams(words)
        is_empty = words.counts == 0
        log_importance, marker_score = (
            _sum_bucket_weights(weights, ngrams) for weights in broadcast.value
        )
        marker_excess = marker_score - np.log(np.maximum(2 * words.counts - 1, 1))
        return (
            words.counts,
            pa.array(log_importance, mask=is_empty),
            pa.array(marker_excess, mask=is_empty),
        )

    schema = "n_words bigint, log_importance double, marker_excess double"
    return with_arrow_columns(
        docs_df, score_batch, schema, "text", piece_size=_TEXT_BYTES_PER_CALL
    )


def resample(
    scored_df: DataFrame, k: int, seed: int = 0, eligible: str = "TRUE"
) -> DataFrame:
    """Add ``selected``, true for the top ``k`` rows by ``log_importance`` plus Gumbel noise.

    ``scored_df`` is read more than once, so persist it first. The noise is derived from the seed and
    ``doc_id``, so results are deterministic. Duplicate rows tie, and all rows tied at the cutoff are
    selected. Only ``eligible`` rows with a non-null score are sampled; if there are fewer than ``k``,
    all of them are selected.
    """
    sort_key = F.when(F.expr(eligible), F.col("log_importance") + _gumbel_noise(seed))
    counts_df = (
        scored_df.filter(sort_key.isNotNull())
        .groupBy((-sort_key).alias("descending"))
        .count()
    )
    ranked_df = with_running_total(counts_df, "descending", "count")
    (cutoff,) = (
        ranked_df.filter(F.col("weight_before") < k).agg(-F.max("descending")).first()
    )
    return scored_df.withColumn(
        "selected", F.coalesce(sort_key >= F.lit(cutoff), F.lit(False))
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.ln(-F.ln(uniform))


def _extract_ngrams(words: Words) -> _NGrams:
    return [words.ngrams(1), words.ngrams(2)]


def _hash_features(
    ngrams: _NGrams, bucket_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket indices and per-text offsets for unigrams, then for bigrams.

    Unigrams use even buckets and bigrams odd ones, so the more numerous bigrams cannot dilute the
    unigram signal through hash collisions.
    """
    shift = np.uint64(65 - bucket_count.bit_length())
    for parity, (hashes, offsets) in enumerate(ngrams):
        yield (hashes >> shift).view(np.int64) & ~1 | parity, offsets


def _sum_bucket_weights(weights: np.ndarray, grams: _NGrams) -> np.ndarray:
    features = _hash_features(grams, len(weights))
    return sum(
        segment_sums(weights[buckets], offsets, np.float64)
        for buckets, offsets in features
    )


def _top_candidate_buckets(weights: np.ndarray, grams: _NGrams) -> np.ndarray:
    """Return each text's top ``_VOTES_PER_TEXT`` distinct candidate buckets by log ratio."""
    text_bucket_keys = [
        (offsets_to_segment_ids(offsets) * len(weights) + buckets)[weights[buckets] > 0]
        for buckets, offsets in _hash_features(grams, len(weights))
    ]
    text_ids, buckets = np.divmod(
        sorted_distinct(np.concatenate(text_bucket_keys)), len(weights)
    )
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    return buckets[np.lexsort((-weights[buckets], text_ids))][ranks < _VOTES_PER_TEXT]


def _all_buckets(bucket_count: int, grams: _NGrams) -> np.ndarray:
    return np.concatenate(
        [buckets for buckets, _ in _hash_features(grams, bucket_count)]
    )


def _bucket_counts(docs_df: DataFrame, bucket_bits: int) -> np.ndarray:
    return _count_selected_buckets(
        docs_df, 1 << bucket_bits, partial(_all_buckets, 1 << bucket_bits)
    )


def _count_selected_buckets(
    docs_df: DataFrame,
    bucket_count: int,
    select_buckets: Callable[[_NGrams], np.ndarray],
) -> np.ndarray:
    """Count how often ``select_buckets`` returns each bucket across the n-grams of all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bucket_count, np.int64)
        for batch in batches:
            for row_slice in iter_batch_slices(
                get_lengths(batch["text"]), _TEXT_BYTES_PER_CALL
            ):
                np.add.at(
                    counts,
                    select_buckets(_extract_ngrams(Words(batch["text"][row_slice]))),
                    1,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partition_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    buckets, sums = partition_counts_df.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(bucket_count)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts
