"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from fieldcheck.llm.repeats import remove_repeats
from fieldcheck.llm.suffix_index import SuffixIndex
from fieldcheck.operators import lookup
from tests.helpers import assert_rows_equal, create_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_ordered,
    generate_prose,
    create_documents_df,
)


def run_remove_repeats(spark, texts, *args):
    return collect_ordered(
        remove_repeats(create_documents_df(spark, texts), *args), "removed", "kept"
    )


def test_suffix_index_levels_stay_sorted_and_match_batch_count_bits():
    rng = np.random.default_rng(0)
    text = rng.choice(np.array([0, 255], np.uint8), 4_000)
    raw, index = text.tobytes(), SuffixIndex(text, 13)
    for n_batches, batch in enumerate(
        np.array_split(rng.permutation(len(raw) - 12), 11), 1
    ):
        index.add(batch)
        assert sum(2**rank for rank in index.levels) == n_batches
    counts = Counter(raw[i : i + 13] for i in range(len(raw) - 12))
    levels = [
        [raw[i : i + 13] for i in level.starts] for level in index.levels.values()
    ]
    assert all(level == sorted(level) for level in levels)
    assert sorted(suffix for level in levels for suffix in level) == sorted(counts)
    assert index.is_repeated.tolist() == [
        counts[raw[i : i + 13]] > 1 for i in range(len(raw))
    ]


def test_duplicates_shared_passages_and_periodic_texts_match_reference(spark):
    passage = generate_prose(300, "passage", "cc")
    long_text = generate_prose(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 200, 0),
        "ab" * 40_000,
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        f"{generate_prose(50, n)}{passage[n : 130 + 9 * n]}{generate_prose(50, -n)}"
        for n in range(1, 60)
    ]
    texts += [generate_prose(100, "copy")] * 3 + [
        f"{generate_prose(40, 'twice')}|{generate_prose(40, 'twice')}"
    ]
    assert run_remove_repeats(spark, texts) == plain.remove_repeated_spans(texts, 200)


def test_repeat_must_reach_min_length_within_one_document(spark):
    short, exact, split = (
        generate_prose(90, seed)[:size] for seed, size in enumerate((199, 200, 300))
    )
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        exact,
        split,
        split[:150],
        split[150:],
    ]
    expected = [[], [], [(1, 201)], [(0, 200)], [], [], []]
    assert [spans for spans, _ in run_remove_repeats(spark, texts)] == expected


@pytest.mark.parametrize("size", [8, 25, 200])
def test_matches_reference_with_skewed_anchors_and_broadcast_disabled(
    spark, size, small_batches, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    rng = random.Random(size)
    passage = generate_prose(size, "passage")[: size * 3 // 2]
    noise = ("".join(rng.choices("abc", k=rng.randrange(size + 5))) for _ in range(240))
    texts = [
        left + passage[rng.randrange(size) :] + right
        for left, right in zip(noise, noise)
    ]
    assert run_remove_repeats(
        spark, texts, size, 16 * size
    ) == plain.remove_repeated_spans(texts, size)


def test_rows_with_null_or_duplicate_ids_are_compared_by_text(spark):
    a, b, c, d = (generate_prose(80, seed) for seed in "abcd")
    rows = [(1, a), (1, a), (1, b), (None, c), (None, d)]
    result_df = remove_repeats(create_df(spark, "doc_id bigint, text string", rows))
    expected = [(1, ""), (1, ""), (1, b), (None, c), (None, d)]
    assert_rows_equal(result_df.selectExpr("doc_id", "string(kept)"), expected)
