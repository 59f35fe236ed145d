"""Tests for PII detection: patterns against reference regexes, and numerical checks of the network.

All addresses and numbers here are synthetic test data.
"""

import random
from dataclasses import fields
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldcheck.llm.pii import jobs, network, patterns, tagging
from tests.helpers import create_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_ordered,
    generate_prose,
    create_documents_df,
)

TEXT_FRAGMENTS = [*"ab@@...+- (()0125é", "255", "256"]
TEXT_FRAGMENTS += ["a@b.c", "1.2.3.4", "4111111111111111", "+1 555 010 99"]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [generate_prose(60, n, lang) for lang in SYLLABLES for n in range(60)]
    return jobs.train(create_documents_df(spark, texts))


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_patterns_match_reference_regexes(text):
    actual = [
        (patterns.PII_KINDS[kind], start, end)
        for start, kind, end in patterns.find(text)
    ]
    assert actual == plain.find_pii_spans(text)


def test_patterns_run_in_linear_time_on_repetitive_input():
    for fragment in ("a", "1", "1 ", "@a.", "+1(", "a@"):
        assert patterns.find(f"{fragment * 300_000} ; x@y.z")[-1][
            1
        ] == patterns.PII_KINDS.index("email")
    assert patterns.find("0" * 5_000 + "1.2.3.4") == [
        (0, patterns.PII_KINDS.index("ip"), 5_007)
    ]


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    model = network.init_network(rng, np.float64)
    model.transitions[:] = rng.normal(size=model.transitions.shape)
    classes = rng.integers(12, size=(6, 3))
    tags = rng.integers(network.NUM_TAGS, size=(6, 3))
    loss, gradients = model.gradients(classes, tags)
    for field in fields(model):
        weights = getattr(model, field.name)
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        loss_delta = model.gradients(classes, tags)[0] - loss
        weights -= step
        assert loss_delta == pytest.approx(
            (getattr(gradients, field.name) * step).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 4, 1, 3])
    scores = rng.normal(size=(10, network.NUM_TAGS))
    transitions = rng.normal(size=(network.NUM_TAGS,) * 2)

    def find_best_path(emissions):
        def score_path(path):
            return (
                emissions[range(len(emissions)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(
            product(range(network.NUM_TAGS), repeat=len(emissions)), key=score_path
        )

    expected = [
        tag
        for emissions in np.split(scores, lengths.cumsum()[:-1])
        for tag in find_best_path(emissions)
    ]
    assert tagging.viterbi(scores, lengths, transitions).tolist() == expected


def test_search_pruning_does_not_change_tags(tagger, monkeypatch):
    rng = random.Random(2)
    snippets = ("".join(rng.choices(TEXT_FRAGMENTS, k=9)) for _ in range(89))
    texts = [
        f"{generate_prose(n, n)} {snippet} {generate_prose(90, n)}"
        for n, snippet in enumerate(snippets, 1)
    ]
    monkeypatch.setattr(tagging, "_WINDOWS_PER_BATCH", 16)
    pruned_tags = tagging.tag(tagger, pa.array(texts))
    monkeypatch.setattr(tagging, "_may_be_tagged", lambda *_: True)
    unpruned_tags = tagging.tag(tagger, pa.array(texts))
    assert pruned_tags and pruned_tags.keys() == unpruned_tags.keys()
    assert all(
        np.array_equal(pruned_tags[row], unpruned_tags[row]) for row in pruned_tags
    )


def test_tagger_detects_nonstandard_formats_across_window_boundaries(spark, tagger):
    kind_by_value = {
        "(212) 555-0187": "phone",
        "415-555-0132": "phone",
        "4000123412341235": "card",
    }
    cases = [(value, start) for value in kind_by_value for start in range(425, 455)]
    texts = [
        f"{generate_prose(99, start)[: start - 1]} {value} {generate_prose(30, 0)}"
        for value, start in cases
    ]
    actual = collect_ordered(
        jobs.find(create_documents_df(spark, texts), tagger), "spans"
    )
    assert actual == [
        [(kind_by_value[value], start, start + len(value), False)]
        for value, start in cases
    ]


def test_clean_texts_and_non_pii_numbers_are_not_redacted(spark, tagger):
    numbers = (
        "1999",
        "3.14",
        "12:30",
        "2024-03-15",
        "45%",
        "$19.99",
        "1,250",
        "(2021)",
        "7",
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(20_000, "clean", lang) for lang in SYLLABLES),
    ]
    texts += [
        f"{generate_prose(9, number)} {number} {generate_prose(9, 0)}"
        for number in numbers
    ]
    assert (
        collect_ordered(jobs.redact(create_documents_df(spark, texts), tagger), "text")
        == texts
    )


def test_redaction_uses_code_point_offsets_and_handles_long_texts(spark, tagger):
    long_text = generate_prose(150_000, "long")
    texts = [
        "😀é ana@mail.example.org, 10.0.0.255 and +1 (555) 010-9999.",
        "+41111111111114",
        f"{long_text} 4000123412341235",
    ]
    expected = ["😀é [EMAIL], [IP] and [PHONE].", "[PHONE]", f"{long_text} [CARD]"]
    assert (
        collect_ordered(jobs.redact(create_documents_df(spark, texts), tagger), "text")
        == expected
    )


def test_tagger_learns_new_format_from_labels(spark):
    def make_example(seed):
        prefix = generate_prose(8, seed)
        value = f"{seed % 90 + 10}/{seed * 7919 % 90000 + 10000}/X"
        return f"{prefix} {value} {generate_prose(8, 0)}", (
            "phone",
            len(prefix) + 1,
            len(prefix) + 11,
        )

    invalid_labels = [None, ("name", 0, 3), ("ip", 5, 10**6), ("ip", None, 2)]
    rows = [
        (text, [span, *invalid_labels]) for text, span in map(make_example, range(300))
    ] + [("x", None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = jobs.train(create_df(spark, schema, rows), steps=150)
    texts, spans = zip(*map(make_example, range(300, 330)))
    actual = collect_ordered(
        jobs.find(create_documents_df(spark, texts), model), "spans"
    )
    assert actual == [[(*span, False)] for span in spans]
