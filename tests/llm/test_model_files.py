"""Model save/load round-trip tests. The languages and the toxic term are synthetic."""

import pytest

from quadrel.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
)
from quadrel.llm.model_files import load_model, publish_model
from quadrel.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import LABELLED_SCHEMA, make_df, generate_language_text


@pytest.fixture
def docs(spark):
    rows = [
        (n, generate_language_text(lang, n, 20) + " grumblefug" * (n % 3 == 0), lang)
        for n, lang in enumerate(["ka", "zh"] * 15)
    ]
    return make_df(spark, [*rows, (None, None, None)], LABELLED_SCHEMA)


def test_language_model_round_trip_preserves_predictions(spark, docs, tmp_path):
    trained = fit_language_model(docs, LanguageTrainingConfig(steps=10))
    publish_model(spark, trained, str(tmp_path))
    loaded = load_model(spark, LanguageModel, str(tmp_path))
    assert loaded.languages == ("ka", "zh")
    assert all(
        expected == actual
        for expected, actual in docs.select(
            trained.predict("text"), loaded.predict("text")
        ).collect()
    )
    with pytest.raises(ValueError, match="does not hold a ToxicityModel"):
        load_model(spark, ToxicityModel, str(tmp_path))


def test_toxicity_model_round_trip_preserves_scores(spark, docs, tmp_path):
    trained = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id % 3 = 0 AS toxic")
    )
    publish_model(spark, trained, str(tmp_path))
    loaded = load_model(spark, ToxicityModel, str(tmp_path))
    assert len(loaded.buckets) > 0
    assert all(
        expected == actual
        for expected, actual in docs.select(
            trained.score("text"), loaded.score("text")
        ).collect()
    )
