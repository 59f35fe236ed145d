"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

from fractions import Fraction

import pytest

from fieldcheck.llm import tiles
from fieldcheck.llm.jaccard import JaccardJoin, JoinSettings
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


def run_similarity_join(spark, texts, **settings):
    join = JaccardJoin(create_documents_df(spark, texts), JoinSettings(**settings))
    return collect_ordered(join.classes(), "class_id", "n_links")


@pytest.fixture(scope="module")
def crowded():
    """Return exact and near duplicates, an edit chain, and dissimilar texts sharing boilerplate."""
    texts = [
        replace_random_words(generate_prose(200, "crowd"), n % 5, n) for n in range(150)
    ]
    texts += [
        f"{generate_prose(40, 'notice')} {generate_prose(45, n)}" for n in range(250)
    ]
    texts += [generate_prose(300, "chain")]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 4, step))
    return texts + EDGE_CASE_TEXTS * 2


def test_clusters_and_link_counts_match_brute_force(spark, crowded):
    texts = [
        *crowded,
        generate_prose(40_000, "long"),
        replace_random_words(generate_prose(40_000, "long"), 300, 0),
    ]
    assert run_similarity_join(spark, texts) == plain.jaccard_clusters(texts)


def test_deep_splits_tiling_and_shuffle_joins_preserve_results(
    spark, crowded, small_batches, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 25)
    assert run_similarity_join(
        spark, crowded, bucket_limit=16
    ) == plain.jaccard_clusters(crowded)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    template = generate_prose(200, "template")
    screened_counts = []
    original_screen = tiles.screen

    def screen_spy(df, *args):
        screened_counts.append(df.count())
        return original_screen(df, *args)

    monkeypatch.setattr(tiles, "screen", screen_spy)
    texts = [replace_random_words(template, 1, n) for n in range(3_000)] + [
        template,
        template,
        generate_prose(200, "other"),
    ]
    assert run_similarity_join(spark, texts, bucket_limit=50) == [
        (0, 3_001)
    ] * 3_002 + [(3_002, 0)]
    assert screened_counts[0] < 2 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for pair in range(400):
        words = [f"{pair}-{n}" for n in range(104)]
        texts += " ".join(words), " ".join(words[: 84 - pair % 2])
    assert [n_links for _, n_links in run_similarity_join(spark, texts)] == [
        1,
        1,
        0,
        0,
    ] * 200


def test_finds_match_among_false_positive_candidates(spark):
    texts = []
    for group in range(60):
        words = [f"{group}-{n}" for n in range(104)]
        texts += map(" ".join, (words, words[:-1]))
        texts += (
            " ".join(words[:90] + [prefix + word for word in words[90:]])
            for prefix in "abc"
        )
    assert run_similarity_join(spark, texts) == plain.jaccard_clusters(texts)


def test_custom_shingle_size_and_threshold(spark, crowded):
    actual = run_similarity_join(spark, crowded, shingle_words=2, threshold=0.5)
    assert actual == plain.jaccard_clusters(crowded, 2, Fraction(1, 2))


def test_short_texts_match_only_on_identical_word_sequences(spark):
    texts = ["a b", "a\n b ", "b a", "a b c", "w " * 5, "w " * 500, "w " * 4]
    assert run_similarity_join(spark, texts) == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (6, 0),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c = (generate_prose(200, seed) for seed in "abc")
    rows = [
        (7, a),
        (7, a),
        (9, a),
        (None, replace_random_words(a, 1, 0)),
        (None, b),
        (None, b),
        (7, c),
    ]
    rows += [(1, None), (1, None), (2, ""), (3, "")]
    deduplicated_df = JaccardJoin(
        create_df(spark, "doc_id bigint, text string", rows)
    ).survivors()
    assert_rows_equal(deduplicated_df, [(7, a), (None, b), *rows[-5:]])


def test_required_runs_increase_with_depth_and_recall():
    default = JoinSettings()
    low_recall = JoinSettings(recall=0.9)
    assert low_recall.runs_needed(4) < default.runs_needed(4) < default.runs_needed(12)
