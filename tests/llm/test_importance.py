"""Tests for importance resampling: log ratios against reference counts, and sample distribution."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from fieldcheck.llm import importance
from tests.helpers import create_df
from tests.llm import plain
from tests.llm.corpus import collect_ordered, generate_prose, create_documents_df

SCORED_SCHEMA = "doc_id bigint, log_importance double"
# Synthetic insults, invented for these tests.
INSULTS = ["grobb", "zlurf", "vexxo", "drekk", "fnord"]


def generate_toxic_text(num_words, seed):
    """Generate clean prose and insert three insults at random positions."""
    rng = random.Random(seed)
    words = generate_prose(num_words, f"rude {seed}").split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def get_rejection_flags(spark, texts, unwanted, target):
    docs, unwanted, target = (
        create_documents_df(spark, corpus) for corpus in (texts, unwanted, target)
    )
    markers = importance.fit_markers(unwanted, target)
    scored_df = importance.score(docs, importance.fit(docs, target), markers)
    return collect_ordered(
        scored_df.selectExpr("doc_id", f"NOT {importance.NOT_FLAGGED} AS out"), "out"
    )


def test_scores_are_log_ratios_of_unigram_and_bigram_frequencies(spark):
    raw = ["a b a c", "a b", "x y x y x", None, "", "c"] * 50
    target = raw[:2] * 20

    def extract_features(text):
        return [*plain.words(text), *pairwise(plain.words(text))]

    raw_counts = Counter(feature for text in raw for feature in extract_features(text))
    target_counts = Counter(
        feature for text in target for feature in extract_features(text)
    )

    def log_ratio(feature):
        smoothing = 0.5 / target_counts.total()
        frequencies = [
            counts[feature] / counts.total() + smoothing
            for counts in (target_counts, raw_counts)
        ]
        return math.log(frequencies[0] / frequencies[1])

    dfs = (create_documents_df(spark, texts) for texts in (raw, target))
    ratios = importance.fit(*dfs, smoothing=0.5)
    actual = collect_ordered(
        importance.score(create_documents_df(spark, raw[:6]), ratios), "log_importance"
    )
    expected = [
        sum(map(log_ratio, extract_features(text))) if text else None
        for text in raw[:6]
    ]
    assert actual == pytest.approx(expected)


def test_unseen_prose_is_selected_over_low_quality_text(spark):
    # The low-quality text is synthetic.
    clean = [generate_prose(150, seed) for seed in range(600)]
    low_quality = [
        generate_prose(150, -seed).replace(" ", "$$$ ") for seed in range(1, 201)
    ]
    docs = create_documents_df(spark, clean + low_quality)
    ratios = importance.fit(docs, create_documents_df(spark, clean[:300]))
    selected = collect_ordered(
        importance.resample(importance.score(docs, ratios), 600), "selected"
    )
    assert sum(selected) == 600 and sum(selected[300:600]) >= 295


def test_rows_are_sampled_in_proportion_to_importance(spark):
    scored_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 3) AS log_importance"
    )
    sampled_df = importance.resample(scored_df, 2_000).filter("selected")
    assert sampled_df.count() == 2_000
    assert sampled_df.filter("doc_id % 2 = 1").count() == pytest.approx(1_600, abs=80)
    same_seed_df, other_seed_df = (
        importance.resample(scored_df.repartition(5), 2_000, seed) for seed in (0, 1)
    )
    assert (
        sampled_df.subtract(same_seed_df).isEmpty()
        and not sampled_df.subtract(other_seed_df).isEmpty()
    )


@pytest.mark.parametrize(
    "k, expected", [(0, []), (1, [1, 1]), (3, [1, 1, None]), (9, [1, 1, None, 3])]
)
def test_resample_handles_ties_null_scores_and_extreme_sample_sizes(spark, k, expected):
    scored_df = create_df(
        spark,
        SCORED_SCHEMA,
        [(1, 500.0), (1, 500.0), (None, 0.0), (2, None), (3, -500.0)],
    )
    rows = importance.resample(scored_df, k).collect()
    assert [row.doc_id for row in rows if row.selected] == expected


def test_empty_target_gives_zero_log_ratios(spark):
    ratios = importance.fit(
        create_documents_df(spark, ["a b"]), create_documents_df(spark, [])
    )
    assert abs(ratios).max() < 1e-9


def test_markers_flag_unseen_toxic_texts_of_any_length(spark):
    target = [generate_prose(150, n) for n in range(600)]
    unwanted = [generate_toxic_text(150, n) for n in range(80)]
    sizes = [5, 50, 500, 20_000]
    texts = [generate_toxic_text(size, -size) for size in sizes] + [
        generate_prose(size, -size) for size in sizes
    ]
    actual = get_rejection_flags(spark, [*texts, None, " "], unwanted, target)
    assert actual == [True] * 4 + [False] * 4 + [None] * 2


def test_duplicated_toxic_text_does_not_flag_its_harmless_words(spark):
    harmless = generate_prose(300, "copied")
    unwanted = [generate_toxic_text(150, n) for n in range(80)] + [
        f"{harmless} {' '.join(INSULTS)}"
    ] * 100
    texts = [
        harmless,
        *(generate_prose(150, -n) for n in range(1, 100)),
        generate_toxic_text(150, -1),
    ]
    actual = get_rejection_flags(
        spark, texts, unwanted, [generate_prose(150, n) for n in range(600)]
    )
    assert actual == [False] * 100 + [True]


@pytest.mark.parametrize(
    "unwanted, harmless", [([], ["a"]), (["grobb"] * 99, [None]), ([], [])]
)
def test_no_markers_when_either_corpus_has_no_words(spark, unwanted, harmless):
    dfs = (create_documents_df(spark, texts) for texts in (unwanted, harmless))
    assert not importance.fit_markers(*dfs).any()


def test_ineligible_rows_do_not_count_toward_sample_size(spark):
    scored_df = create_df(
        spark,
        SCORED_SCHEMA,
        [(1, 900.0), (2, 600.0), (3, 300.0), (4, 0.0), (None, 999.0)],
    )
    rows = importance.resample(scored_df, 2, eligible="doc_id != 1").collect()
    assert [row.selected for row in rows] == [False, True, True, False, False]
