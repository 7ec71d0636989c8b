from quadrel.functions.genome import VARIANT_KEY
from quadrel.jobs.quality_control import run_quality_control
from quadrel.operators.quality_filters import (
    Thresholds,
    apply_quality_filters,
    is_balanced,
)
from quadrel.plans.inputs_sql import CLEANED, KEY
from quadrel.sources.matrix_store import read_matrix, read_published_matrix
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql


def test_allele_balance_bounds_are_inclusive(spark):
    cases = [
        ([0, 0], [9, 1], True),
        ([0], [8, 1], False),
        ([0, 1], [3, 1], True),
        ([0, 1], [1, 3], True),
        ([0, 1], [31, 10], False),
        ([0, 2], [5, 0, 5], False),
        ([1, 1], [1, 9], True),
        ([1, 1], [0, 9, 0, 0, 0, 0, 0, 0, 0, 2], False),
        ([0, 1], [2**31 - 1, 2**31 - 1], True),
        ([1, 1], [0, 0], None),
        ([0, 0], [7], None),
        ([0, 0], None, None),
        (None, [5, 5], None),
    ]
    entries = spark.createDataFrame(
        cases, "gt array<int>, ad array<int>, expected boolean"
    )
    assert_same_rows(entries.select("gt", "ad", is_balanced()), cases)


def test_published_and_lazy_qc_results_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    matrix = read_matrix(spark, awkward_dir)
    _, funnel = run_quality_control(matrix, str(tmp_path))
    for cleaned in (
        read_published_matrix(spark, str(tmp_path)),
        apply_quality_filters(matrix),
    ):
        for table, sql in [
            (
                cleaned.entries.select(matrix.entries.columns),
                f"{KEY}, sample_id, gt, ad, dp, gq FROM kept_calls",
            ),
            (cleaned.variants.select(VARIANT_KEY), f"{KEY} FROM kept_variants"),
            (cleaned.samples.select("sample_id"), "sample_id FROM kept_samples"),
        ]:
            assert_same_rows(
                table, run_sql(awkward_dir, f"WITH {CLEANED} SELECT {sql}")
            )

    tables_by_step = {
        "input": ("cohort", "variants", "genotypes"),
        "sample filter": (
            "kept_samples",
            "variants",
            "genotypes SEMI JOIN kept_samples USING (sample_id)",
        ),
        "call filter": ("kept_samples", "variants", "calls"),
        "variant filter": ("kept_samples", "kept_variants", "kept_calls"),
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT '{step}', "
        + ", ".join(f"(SELECT count(*) FROM {table})" for table in tables)
        for step, tables in tables_by_step.items()
    )
    expected = collect_sorted_rows(run_sql(awkward_dir, f"WITH {CLEANED} {counts_sql}"))
    assert len({row[3] for row in expected} - {0}) == 4
    assert collect_sorted_rows(funnel) == expected


def test_thresholds_are_configurable(spark, awkward_dir):
    matrix = read_matrix(spark, awkward_dir)
    default_result = apply_quality_filters(matrix)
    assert (
        apply_quality_filters(
            matrix, Thresholds(min_mean_depth=0, min_call_rate=0.5)
        ).n_samples
        > default_result.n_samples
    )
    assert (
        apply_quality_filters(matrix, Thresholds(min_alt_freq=0.5)).n_variants
        < default_result.n_variants
    )
    assert apply_quality_filters(matrix, Thresholds(min_call_rate=1)).entries.isEmpty()
