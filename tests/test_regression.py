from collections import defaultdict
from math import erfc
from statistics import NormalDist, median

import numpy as np
import pytest

from quadrel.jobs.association_study import ancestry_adjusted_scan
from quadrel.operators.blocks import pack_dosages
from quadrel.operators.linear_regression import linear_scan, packed_linear_scan
from quadrel.operators.logistic_regression import logistic_scan
from quadrel.operators.pca import principal_components
from quadrel.operators.scan_results import find_lead_variants
from quadrel.plans import association, association_sql
from quadrel.plans.inputs import load_cleaned_matrix, load_matrix_with_traits
from quadrel.plans.inputs_sql import CLEANED, KEY
from tests.brute_force import DenseMatrix, least_squares, logistic
from tests.helpers import (
    assert_same_rows,
    make_matrix_tables,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

TRAIT = "caffeine_consumption"


def test_ancestry_adjusted_scan_matches_dense_least_squares(spark, data_dir):
    expected = DenseMatrix.read(data_dir, cleaned=True).ancestry_adjusted_scan()
    assert_same_rows(association.association_scan_ancestry(spark, data_dir), expected)


def test_logistic_scan_matches_dense_newton(spark, data_dir):
    dense = DenseMatrix.read(data_dir)
    expected = dense.scan(
        logistic, dense.trait("purple_hair"), dense.trait("is_female")
    )
    assert_same_rows(association.association_scan_logistic(spark, data_dir), expected)


def test_genomic_inflation_uses_exact_median(spark, data_dir):
    dense = DenseMatrix.read(data_dir, cleaned=True)
    scans = {
        "unadjusted": dense.scan(least_squares, dense.trait(TRAIT)),
        "adjusted": dense.ancestry_adjusted_scan(),
    }
    expected = []
    for model, scan in scans.items():
        p_values = [row[-1] for row in scan if row[-1] is not None]
        median_p = median(p_values) if p_values else None
        inflation = (
            median_p and NormalDist().inv_cdf(1 - median_p / 2) ** 2 / 0.4549364231
        )
        expected.append(
            (model, len(p_values), sum(p < 5e-8 for p in p_values), median_p, inflation)
        )
    assert_same_rows(association.confounding_check(spark, data_dir), expected)


def test_meta_analysis_is_inverse_variance_weighted_mean_across_populations(
    spark, data_dir
):
    fits_by_variant = defaultdict(list)
    for row in collect_sorted_rows(
        run_sql(data_dir, association_sql.ASSOCIATION_BY_POPULATION)
    ):
        if row[6] is not None:
            fits_by_variant[row[:4]].append(row[5:8])
    expected = []
    for key, fits in fits_by_variant.items():
        sample_sizes, betas, std_errors = np.array(fits).T
        beta = np.average(betas, weights=std_errors**-2)
        std_error = (std_errors**-2).sum() ** -0.5
        q = (((betas - beta) / std_errors) ** 2).sum()
        dof = len(fits) - 1
        i_squared = ((q - dof) / q if q > dof else 0.0) if dof else None
        expected.append(
            (
                *key,
                len(fits),
                int(sample_sizes.sum()),
                beta,
                std_error,
                i_squared,
                erfc(abs(beta) / std_error / 2**0.5),
            )
        )
    assert_same_rows(association.association_meta_analysis(spark, data_dir), expected)


def test_group_intercepts_match_indicator_covariates_on_cleaned_matrix(
    spark, awkward_dir
):
    dense = DenseMatrix.read(awkward_dir, cleaned=True)
    labels = [sample["super_population"] for sample in dense.samples]
    indicators = [
        np.array([np.nan if label is None else label == population for label in labels])
        for population in sorted(set(labels) - {None})[1:]
    ]
    scan_df = linear_scan(
        load_cleaned_matrix(spark, awkward_dir),
        TRAIT,
        ["is_female", "purple_hair"],
        "super_population",
    )
    covariates = [dense.trait("is_female"), dense.trait("purple_hair"), *indicators]
    assert_same_rows(
        scan_df.drop("sum_x", "y_transpose_x"),
        dense.scan(least_squares, dense.trait(TRAIT), *covariates),
    )


def test_logistic_scan_supports_numeric_covariate(spark, awkward_dir):
    dense = DenseMatrix.read(awkward_dir)
    scan_df = logistic_scan(
        load_matrix_with_traits(spark, awkward_dir), "purple_hair", ["is_female", TRAIT]
    )
    assert_same_rows(
        scan_df,
        dense.scan(logistic, *map(dense.trait, ["purple_hair", "is_female", TRAIT])),
    )


def test_too_few_components_give_null_fits_and_preserve_sample_count(degenerate):
    scan_df = ancestry_adjusted_scan(degenerate, principal_components(degenerate, k=1))
    assert collect_sorted_rows(scan_df.select("n", "beta").distinct()) == [(8, None)]


@pytest.fixture(scope="module")
def degenerate(spark, tmp_path_factory):
    """Build a genotype matrix of regression edge cases.

    The variants at positions 1 to 5 are: non-degenerate, constant, all missing, collinear with sex,
    and a perfect predictor of both traits.
    """
    regular_dosages = [0, 1, 1, 2, 0, 0, 2, 1]
    sex = [0, 1] * 4
    perfect_predictor = [0, 0, 1, 1, 2, 2, 0, 0]
    tables = make_matrix_tables(
        [regular_dosages, [1, None] * 4, [None] * 8, sex, perfect_predictor]
    )
    phenotypes = [
        (sample_id, "ALDA", bool(is_female), dosage > 0, 3 * dosage + 1)
        for (sample_id,), is_female, dosage in zip(
            tables["cohort"], sex, perfect_predictor
        )
    ]
    return load_matrix_with_traits(
        spark,
        write_tables(tmp_path_factory.mktemp("fits"), phenotypes=phenotypes, **tables),
    )


@pytest.mark.parametrize(
    ("trait", "covariates", "testable"),
    [
        (TRAIT, [], {1, 4}),
        (TRAIT, ["is_female"], {1}),
        (TRAIT, ["is_female", "NOT is_female"], set()),
        (TRAIT, ["0.1"], set()),
        ("7", [], set()),
        (f"if(sample_id IN ('S0000', 'S0003'), {TRAIT}, NULL)", [], set()),
    ],
)
def test_rank_deficient_or_zero_residual_linear_fits_are_null(
    degenerate, trait, covariates, testable
):
    rows = linear_scan(degenerate, trait, covariates).collect()
    assert len(rows) == 5
    assert {row.pos for row in rows if row.p_value is not None} == testable
    assert {row.pos for row in rows if row.beta is not None} == testable
    packed_scan_df = packed_linear_scan(
        pack_dosages(degenerate), degenerate.samples, trait, covariates
    )
    assert_same_rows(packed_scan_df, [row for row in rows if row.pos != 3])


def test_logistic_fits_without_finite_unique_mle_are_null(degenerate):
    rows = logistic_scan(degenerate, "purple_hair", ["is_female"]).collect()
    assert {row.pos: row.beta is not None for row in rows} == {
        1: True,
        2: False,
        3: False,
        4: False,
        5: False,
    }


def brute_force_lead_variants(scan: list[tuple], distance: int) -> list[tuple]:
    leads = []
    for row in scan:
        neighbours = [
            other
            for other in scan
            if other[0] == row[0] and abs(other[1] - row[1]) <= distance
        ]
        if row == min(neighbours, key=lambda other: (other[5], other[:4])):
            leads.append(
                (
                    *row,
                    row[5] < 5e-8,
                    len(neighbours),
                    sum(other[5] < 5e-8 for other in neighbours),
                )
            )
    return leads


def test_lead_variants_match_brute_force_on_dense_scan(spark, data_dir):
    scan = DenseMatrix.read(data_dir, cleaned=True).ancestry_adjusted_scan()
    expected = brute_force_lead_variants(
        [(*row[:4], row[5], row[8]) for row in scan if row[8] is not None], 500_000
    )
    assert_same_rows(association.association_lead_variants(spark, data_dir), expected)


def test_lead_variants_handle_ties_and_overlapping_windows(spark):
    rng = np.random.default_rng(2)
    sites = {
        (str(n % 2), n // 4 + 1, "A", "CG"[n // 2 % 2])
        for n in rng.integers(1200, size=300).tolist()
    }
    scan = [(*site, 1.0, float(10.0 ** -rng.integers(5, 10))) for site in sorted(sites)]
    scan_df = spark.createDataFrame(
        scan, ["contig", "pos", "ref_allele", "alt_alleles", "beta", "p_value"]
    )
    assert_same_rows(
        find_lead_variants(scan_df, distance=7), brute_force_lead_variants(scan, 7)
    )


def test_rare_variant_burden_matches_dense_least_squares(spark, data_dir):
    sql = f"""
        WITH {CLEANED}
        SELECT contig, (pos - 1) // 1000000 * 1000000 + 1, concat_ws(':', {KEY}), sample_id, dosage
        FROM calls SEMI JOIN (
            FROM tallies WHERE alt_freq > 0 AND alt_freq <= 0.01 AND alt_alleles NOT LIKE '%,%'
        ) USING ({KEY}) WHERE dosage > 0"""
    dense = DenseMatrix.read(data_dir, cleaned=True)
    carriers_by_region = defaultdict(list)
    for contig, start, *carrier in collect_sorted_rows(run_sql(data_dir, sql)):
        carriers_by_region[contig, start].append(carrier)
    expected = []
    for region, carriers in carriers_by_region.items():
        burden = [
            sum(dosage for _, carrier_id, dosage in carriers if carrier_id == sample_id)
            for sample_id in dense.sample_ids
        ]
        traits = map(dense.trait, ("caffeine_consumption", "is_female"))
        y, x, *covariates = np.column_stack(
            [next(traits), burden, *traits, dense.components(3)[1]]
        ).T
        design = np.column_stack([x, np.ones(len(x)), *covariates])
        is_complete = np.isfinite(design).all(axis=1) & np.isfinite(y)
        beta, std_error, _, p_value = least_squares(design[is_complete], y[is_complete])
        counts = (
            len({variant for variant, _, _ in carriers}),
            int(is_complete.sum()),
            int((x[is_complete] > 0).sum()),
        )
        expected.append((*region, *counts, beta, std_error, p_value))
    assert_same_rows(association.rare_variant_burden(spark, data_dir), expected)
