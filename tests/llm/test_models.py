"""Tests that models are unchanged by a save/load round trip."""

import numpy as np
import pytest

from fieldcheck.llm import language, models
from fieldcheck.llm.pii import network
from tests.helpers import create_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered,
    generate_prose,
    create_documents_df,
)


def save_and_load(warehouse, model):
    models.save(warehouse, "crawl 1/2", model)
    return models.load(warehouse, "crawl 1/2")


def test_round_trip_preserves_language_model_scores(spark, warehouse):
    rows = [
        (generate_prose(60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(8)
    ]
    model = language.train(create_df(spark, "text string, lang string", rows))
    holdout_df = create_documents_df(
        spark, [generate_prose(40, "unseen", lang) for lang in SYLLABLES], 1
    )
    before, after = (
        collect_ordered(language.identify(holdout_df, classifier), "lang_pred", "score")
        for classifier in (model, save_and_load(warehouse, model))
    )
    assert after == before and [lang for lang, _ in after] == list(SYLLABLES)


@pytest.mark.parametrize(
    "model",
    [
        network.init_network(np.random.default_rng(0)),
        language.LanguageModel(
            (), 4, np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        ),
    ],
)
def test_round_trip_preserves_field_values_shapes_and_types(warehouse, model):
    loaded = save_and_load(warehouse, model)
    assert type(loaded) is type(model)
    for field, value in vars(model).items():
        assert type(getattr(loaded, field)) is type(value)
        np.testing.assert_array_equal(getattr(loaded, field), value, strict=True)


def test_load_returns_latest_model_saved_under_name(warehouse):
    for ratios in (np.zeros(4), np.log(np.arange(1, 1 << 18))):
        np.testing.assert_array_equal(
            save_and_load(warehouse, ratios), ratios, strict=True
        )


def test_unknown_name_and_unsupported_type_raise(warehouse):
    with pytest.raises(FileNotFoundError):
        models.load(warehouse, "absent")
    with pytest.raises(TypeError):
        models.save(warehouse, "settings", {"ridge": 0.1})
