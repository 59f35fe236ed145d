"""Tests for the quality ledger.

Metrics are checked against hand-computed values, and policies and ablations against
reference bitmask logic.
"""

import pytest

from fieldcheck.llm import ledger
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import collect_ordered, generate_prose, create_documents_df

BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def keeps(policy, failures):
    return (
        not failures & policy.fatal
        and (failures & policy.minor).bit_count() <= policy.tolerated
    )


def test_computes_quality_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \t\n\n\x0b\r\x0c": (0, 0, 0, 0, 0),
        "é😀\xa0x\x1fy <#1>": (2, 10, 3, 0, 0),
        "a\n\na\n \na \na\r\n \na": (5, 5, 0, 2, 0),
        "a b c d e x a b c d\ne y": (12, 12, 0, 0, 10),
        "a b c d e": (5, 5, 0, 0, 0),
        "w w w w w": (5, 5, 0, 0, 0),
        "w w w w w w": (6, 6, 0, 0, 6),
        "ab\n" * 400_000: (400_000, 800_000, 0, 399_999, 400_000),
    }
    metrics_df = ledger.with_quality_metrics(
        create_documents_df(spark, list(cases), partitions=1)
    )
    assert collect_ordered(metrics_df, *BASIC_METRICS) == list(cases.values())


def test_each_violation_sets_its_failure_bit_and_clean_text_sets_none(spark):
    # The low-quality texts are synthetic.
    clean = generate_prose(200, 0)
    violations = {
        "too_few_words": "Only these words.",
        "repeated_phrases": f"{clean} {clean}",
        "many_symbols": clean.replace(" ", "# "),
        "repeated_lines": clean + "\nHome." * 20,
        "shouting": clean.upper(),
        "few_letters": " ".join(map(str, range(99))),
        "odd_word_length": clean.replace(" ", ""),
        "one_word_dominates": clean.replace(" ", " the "),
        "few_sentences": clean.replace(".", ""),
        "many_ellipses": clean.replace(".", "…"),
        "many_bullets": "• " + clean.replace("\n", "\n• "),
        "too_many_words": generate_prose(100_001, 0),
    }
    metrics_df = ledger.with_quality_metrics(
        create_documents_df(spark, [clean, None, *violations.values()])
    )
    clean_mask, null_mask, *violation_masks = collect_ordered(metrics_df, "failures")
    assert (clean_mask, null_mask) == (0, ledger.rule_mask(["too_few_words"]))
    triggered_rules = [
        rule
        for rule, mask in zip(violations, violation_masks)
        if mask & ledger.rule_mask([rule])
    ]
    assert triggered_rules == list(ledger.RULES)


def test_value_at_threshold_passes(spark):
    at_limit, past_limit = (
        " ".join(f"w{n}" for n in [*range(count), *range(5)]) for count in (45, 44)
    )
    result_df = ledger.apply(
        ledger.with_quality_metrics(create_documents_df(spark, [at_limit, past_limit])),
        ledger.BASE_POLICY,
    )
    actual = collect_ordered(result_df, "n_words", "n_repeat_words", "kept")
    assert actual == [(50, 10, True), (49, 10, False)]


@pytest.mark.parametrize(
    "policy", [ledger.BASE_POLICY, ledger.STANDARD_POLICY, ledger.STRICT_POLICY]
)
def test_policies_and_ablations_use_failure_masks_without_text(spark, policy):
    masks = [*range(1 << len(ledger.RULES)), 0, 1, 1]
    ledger_df = create_df(
        spark, "failures bigint, n_words bigint", [(mask, 3) for mask in masks]
    )
    expected_decisions = [
        (mask, 3, keeps(policy, mask), policy.version) for mask in masks
    ]
    assert_rows_equal(ledger.apply(ledger_df, policy), expected_decisions)

    expected_ablations = []
    for rule in ledger.RULES:
        bit = ledger.rule_mask([rule])
        num_failed = sum(bool(mask & bit) for mask in masks)
        num_recovered = sum(
            keeps(policy, mask & ~bit) and not keeps(policy, mask) for mask in masks
        )
        expected_ablations.append(
            (rule, num_failed, 3 * num_failed, num_recovered, 3 * num_recovered)
        )
    assert_rows_equal(ledger.compute_ablations(ledger_df, policy), expected_ablations)

    num_kept = sum(keeps(policy, mask) for mask in masks)
    num_rejected = len(masks) - num_kept
    expected_totals = [
        (policy.version, num_kept, 3 * num_kept, num_rejected, 3 * num_rejected)
    ]
    assert_rows_equal(ledger.compare_policies(ledger_df, [policy]), expected_totals)
