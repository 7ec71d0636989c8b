"""Corpus pipeline tests. The documents, injected duplicates and benchmark passage are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from quadrel.scaling import stage
from tests.llm.corpus import (
    LABELLED_SCHEMA,
    collect_row_counts,
    make_df,
    generate_language_text,
)

QUESTION = generate_language_text("ka", 500, 12)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    long_text = generate_language_text("ka", 501, 20_000)
    clean_rows = [
        (n, generate_language_text(language, n, 80), language)
        for n, language in enumerate(["ka", "zh"] * 10, 10)
    ]
    clean_rows += [
        (40, long_text, "ka"),
        (None, generate_language_text("ka", 502, 80), None),
        (10, generate_language_text("zh", 503, 80), "zh"),
    ]
    bad_rows_by_stage = {
        "language_id": [(1, None, "ka"), (2, "", None), (3, "404 - 500", "ka")],
        "exact_dedup": [(4, clean_rows[0][1].upper(), "ka"), clean_rows[1]],
        "near_dedup": [(41, f"{long_text} kari", "ka")],
        "decontamination": [
            (12, f"{generate_language_text('ka', 504, 50)} {QUESTION}", "ka")
        ],
    }
    rows = clean_rows + sum(bad_rows_by_stage.values(), [])
    docs = make_df(spark, rows, LABELLED_SCHEMA)
    expected = Counter(rows)
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, folder), name)
        expected = expected - Counter(bad_rows_by_stage[name])
        assert docs.columns == columns
        assert collect_row_counts(docs, "doc_id", "text", "lang") == expected
    packed_df = corpus_pipeline.packing(spark, docs, folder)
    assert collect_row_counts(packed_df.filter("start = 0"), "doc_id") == Counter(
        row[:1] for row in clean_rows
    )


def test_all_stages_handle_empty_corpus(spark, folder):
    make_df(spark, [], LABELLED_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, folder, monkeypatch
):
    make_df(
        spark, [(n, "text", "ka") for n in range(6)], LABELLED_SCHEMA
    ).write.parquet(f"{folder}/documents.parquet")

    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    def run_build(first_stage, second_stage, resume):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        output_dirs = corpus_pipeline.build_corpus(
            spark, folder, f"{folder}/corpus", resume
        )
        return sorted(
            row.doc_id for row in spark.read.parquet(output_dirs["second"]).collect()
        )

    assert run_build(
        make_filter_stage("doc_id > 0"), make_filter_stage("doc_id < 3"), resume=True
    ) == [1, 2]
    with pytest.raises(InterruptedError):
        run_build(make_filter_stage("doc_id > 2"), failing_stage, resume=False)
    assert run_build(failing_stage, make_filter_stage("doc_id < 5"), resume=True) == [
        3,
        4,
    ]
    assert run_build(failing_stage, failing_stage, resume=True) == [3, 4]
