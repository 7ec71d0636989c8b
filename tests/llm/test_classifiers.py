"""Tests for the language and toxicity classifiers. All languages and insults are synthetic."""

from dataclasses import astuple

import numpy as np
import pytest

from quadrel.llm import language_id, toxicity
from quadrel.llm.learning import balanced_sample
from tests.llm.corpus import (
    LABELLED_SCHEMA,
    SYLLABLES,
    collect_row_counts,
    make_df,
    make_edge_case_rows,
    generate_language_text,
)

INSULTS = ["grumblefug", "snarkwaddle", "blitherdolt"]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, generate_language_text(language, n, 60), language)
        for n, language in enumerate(["ka"] * 60 + ["ak"] * 20 + ["zh"] * 5)
    ]
    rows += [(*row, None) for row in make_edge_case_rows()] + [
        (None, None, "null"),
        (1, "123", "digits"),
    ]
    return language_id.fit_language_model(
        make_df(spark, rows, LABELLED_SCHEMA),
        language_id.LanguageTrainingConfig(steps=150),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            n,
            f"{generate_language_text('ka', n, 40)} {INSULTS[n % 3] if n % 5 == 0 else ''}",
        )
        for n in range(200)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9009, 0), (7777, 1)]
    return toxicity.fit_toxicity_model(
        make_df(spark, rows), make_df(spark, labels, "doc_id long, toxic int")
    )


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    sample = balanced_sample(
        spark.range(20_000).selectExpr("id", "id < 30 AS label"), 400
    ).collect()
    assert len(sample) <= 400
    assert sum(row.label for row in sample) == 30
    assert sum(row.weight for row in sample) == pytest.approx(20_000, rel=0.25)


def test_balanced_sample_removes_duplicates(spark):
    sample_df = balanced_sample(
        spark.range(300).selectExpr("greatest(id, 100) AS text", "'a' AS label"), 300
    )
    assert sorted(row.text for row in sample_df.collect()) == list(range(100, 300))


def test_heavy_duplication_does_not_shrink_balanced_sample(spark):
    distinct_df = spark.range(2_000).selectExpr(
        "id AS text", "if(id < 30, 'rare', 'common') AS label"
    )
    duplicates_df = spark.range(50_000).selectExpr("0L AS text", "'rare' AS label")
    sample = balanced_sample(distinct_df.union(duplicates_df), 200).collect()
    assert sum(row.label == "rare" for row in sample) == 30
    assert sample == balanced_sample(distinct_df, 200).collect()


def test_network_gradients_match_finite_differences(language_model):
    rng = np.random.default_rng(0)
    languages, *parameters = astuple(language_model)
    parameters = [values.astype(float) / 2 for values in parameters]
    model = language_id.LanguageModel(languages, *parameters)
    windows = rng.integers(0, 256, (6, 40), np.uint8)
    labels = rng.integers(0, 3, 6)
    for values, gradient in zip(parameters, model.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, values.shape) * (values != 0)
        losses = []
        for _ in range(2):
            losses.append(
                -np.log(model.probabilities(windows)[range(6), labels]).mean()
            )
            values += perturbation
        assert losses[1] - losses[0] == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


def test_identifies_language_of_unseen_documents_from_full_text(spark, language_model):
    rows = [
        (n, generate_language_text(language, 1000 + n, 15), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (
            100,
            generate_language_text("ka", 1, 400)
            + generate_language_text("ak", 2, 20_000),
            "ak",
        ),
        (101, generate_language_text("ak", 3, 30).upper(), "ak"),
    ]
    predictions_df = language_id.identify_languages(
        make_df(spark, rows, LABELLED_SCHEMA), language_model
    )
    assert language_model.languages == ("ak", "ka", "zh")
    assert predictions_df.filter(
        "lang = lang_pred AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, language_model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 😀"),
        (2, generate_language_text("zh", 2, 30)),
        (3, generate_language_text("ka", 3, 30)),
    ]
    docs = make_df(spark, rows)
    predictions = language_id.identify_languages(docs, language_model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    filtered_df = language_id.filter_by_language(
        docs.filter("doc_id BETWEEN 1 AND 9003"), language_model, ("zh", "ak")
    )
    assert filtered_df.columns == docs.columns
    assert set(collect_row_counts(filtered_df, "doc_id")) == {(2,)}


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_df(spark, [(1, "words", None), (2, "", None)], LABELLED_SCHEMA)
    model = language_id.fit_language_model(docs)
    assert collect_row_counts(
        language_id.identify_languages(docs, model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert set(
        collect_row_counts(language_id.filter_by_language(docs, model), "doc_id")
    ) == {(1,)}
    assert language_id.identify_languages(docs.limit(0), model).collect() == []


def test_flags_misspelled_insults_but_not_other_unseen_words(spark, toxicity_model):
    expected_labels = {
        "GRUMBLEFUG!": 1,
        "grumbelfug": 1,
        "snarkwadle": 1,
        "blitherd0lt": 1,
        "sunflower": 0,
        "": 0,
    }
    rows = [
        (n, f"{generate_language_text('ka', 900 + n, 15)} {word}")
        for n, word in enumerate(expected_labels)
    ]
    predictions = (
        toxicity.score_toxicity(make_df(spark, rows), toxicity_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in predictions] == list(expected_labels.values())


def test_learns_from_term_frequency_when_word_is_in_every_document(spark):
    rows = [
        (
            n,
            generate_language_text("ka", n, 300)
            + " grumblefug" * (10 if n % 4 == 0 else 1),
        )
        for n in range(80)
    ]
    labels_df = make_df(
        spark, [(n, int(n % 4 == 0)) for n in range(60)], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity_model(make_df(spark, rows), labels_df)
    toxic_df = toxicity.score_toxicity(make_df(spark, rows[60:]), model).filter(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in toxic_df.collect()) == list(range(60, 80, 4))


def test_scores_all_edge_case_rows_without_truncation(spark, toxicity_model):
    rows = [
        *make_edge_case_rows(),
        (1, generate_language_text("ka", 1, 20_000) + " snarkwaddle" * 600),
    ]
    predictions = toxicity.score_toxicity(
        make_df(spark, rows), toxicity_model
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.doc_id for row in predictions if row.predicted] == [1]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_without_toxic_labels_predicts_non_toxic(spark, labels):
    docs = make_df(spark, [(1, "grumblefug"), (2, None)])
    model = toxicity.fit_toxicity_model(
        docs, make_df(spark, labels, "doc_id long, toxic int")
    )
    assert collect_row_counts(toxicity.score_toxicity(docs, model), "predicted") == {
        (0,): 2
    }
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
