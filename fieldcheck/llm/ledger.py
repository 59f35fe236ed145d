"""Document quality rules, with failures recorded as a bitmask.

Texts are scanned once to build the ledger, which stores each document's metrics and one bit per
failed rule. A policy is a pair of masks over those bits, so comparing policy versions or measuring
each rule's impact needs only bitwise operations on a narrow table, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import array, literal, struct
from fieldcheck.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    segment_sums,
    with_arrow_columns,
)
from fieldcheck.llm.words import GOLDEN_RATIO_64, WORD_PATTERN, Words

REPEAT_WINDOW_WORDS = 5

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 5-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_cut_lines": "lines that end in an ellipsis",
    "n_bullet_lines": "lines that start with a bullet",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_top_word": "occurrences of the commonest word",
}

# Failure condition for each rule. A rule's position sets its bit, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "few_sentences": "100 * n_ended_lines < 12 * n_lines",
    "many_ellipses": "100 * n_cut_lines > 30 * n_lines",
    "many_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "too_many_words": "n_words > 100000",
}

_SYMBOL = r"[#*$%&|<>]"
_LINE_PATTERNS = {
    "n_ended_lines": r"[.!?。！？।؟][\"'”»)]*\s*$",
    "n_cut_lines": r"(\.\.\.|…)\s*$",
    "n_bullet_lines": r"^\s*[-*•‣◦▪]\s",
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(self.minor)) <= self.tolerated
        )
        return (failures.bitwiseAND(self.fatal) == 0) & within_tolerance


BASE_POLICY = Policy(1, fatal=rule_mask(["too_few_words", "repeated_phrases"]))
STANDARD_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_mask(["many_symbols", "repeated_lines", "shouting", "few_letters"]),
    minor=rule_mask(RULES),
    tolerated=1,
)
STRICT_POLICY = Policy(3, fatal=rule_mask(RULES))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns, computed on the full ``text``, and a ``failures`` bitmask.

    A null text is treated as empty: all its metrics are 0 and it fails only ``too_few_words``.
    Values exactly at a threshold pass. All rows are preserved, including duplicates, and empty input
    produces empty output. Existing columns with these names are replaced; all others pass through.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    bitmask_sql = " | ".join(
        f"if({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    with_metrics = with_arrow_columns(
        docs, _compute_metrics, schema, "text", piece_size=2 << 20
    )
    return with_metrics.withColumn("failures", F.expr(bitmask_sql))


def apply(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Evaluate a policy, adding the ``kept`` flag and ``policy_version``."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Count the documents and words that fail each ``rule``, and those recovered by disabling it.

    An empty ledger produces no rows.
    """
    rules_sql = array(
        struct(rule=literal(name), bit=literal(rule_mask([name]))) for name in RULES
    )
    failures, bit = F.col("failures"), F.col("bit")
    is_recovered = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(F.bitwise_not(bit))
    )
    return (
        _group_by_failures(ledger)
        .selectExpr("*", f"inline({rules_sql})")
        .groupBy("rule")
        .agg(
            *_conditional_totals("failed", failures.bitwiseAND(bit) != 0),
            *_conditional_totals("regained", is_recovered),
        )
    )


def compare_policies(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Count the kept and rejected documents and words for each ``policy_version``."""
    policy_results = [
        F.struct(
            F.lit(p.version).alias("policy_version"),
            p.keeps(F.col("failures")).alias("kept"),
        )
        for p in policies
    ]
    return (
        _group_by_failures(ledger)
        .select("*", F.inline(F.array(*policy_results)))
        .groupBy("policy_version")
        .agg(
            *_conditional_totals("kept", F.col("kept")),
            *_conditional_totals("rejected", ~F.col("kept")),
        )
    )


def _group_by_failures(ledger: DataFrame) -> DataFrame:
    """Aggregate document and word counts by failure bitmask."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return ledger.groupBy("failures").agg(*totals)


def _conditional_totals(prefix: str, condition: Column) -> list[Column]:
    return [
        F.sum(F.when(condition, F.col(unit)).otherwise(0)).alias(f"{prefix}_{unit}")
        for unit in ("documents", "words")
    ]


def _compute_metrics(texts: pa.Array) -> tuple:
    words = Words(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(pc.count_substring_regex(words.distinct, _SYMBOL)),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.distinct, r"\p{L}")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_repeat_words": _count_repeated_words(words),
        "n_top_word": _count_top_word(words),
        **_compute_line_metrics(texts),
    }
    return tuple(metrics[name] for name in MEASUREMENTS)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, offsets = words.ngrams(REPEAT_WINDOW_WORDS)
    keys = hashes + offsets_to_segment_ids(offsets).astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    ngram_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        order[np.append(duplicates, duplicates + 1)]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for i in range(REPEAT_WINDOW_WORDS):
        is_covered[ngram_starts + i] = True
    return segment_sums(is_covered, words.offsets)


def _count_top_word(words: Words) -> np.ndarray:
    keys, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return max_counts


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lengths_to_offsets(get_lengths(lines_per_text))

    def match_lines(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    has_word = match_lines(WORD_PATTERN)
    keys = (
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    distinct_counts = np.bincount(
        sorted_distinct(keys[has_word]) >> 32, minlength=len(texts)
    )
    line_counts = segment_sums(has_word, offsets)
    pattern_counts = {
        name: segment_sums(match_lines(p), offsets)
        for name, p in _LINE_PATTERNS.items()
    }
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_counts,
        **pattern_counts,
    }
