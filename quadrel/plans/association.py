"""Association scans of the stored matrix, with downstream plot data and multiple-testing correction."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.jobs.association_study import StudyDesign, ancestry_adjusted_scan
from quadrel.operators import scan_results
from quadrel.operators.burden import burden_scan
from quadrel.operators.linear_regression import linear_scan, packed_linear_scan
from quadrel.operators.logistic_regression import logistic_scan
from quadrel.operators.pca import principal_components
from quadrel.plans.inputs import load_cleaned_matrix, load_matrix_with_traits
from quadrel.scaling import run_concurrently
from quadrel.sources.tables import read_table

_DESIGN = StudyDesign()
_SUMS = ("sum_x", "y_transpose_x")


def association_scan_unadjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every variant of the cleaned matrix against caffeine consumption, with an intercept only."""
    return linear_scan(load_cleaned_matrix(spark, data_dir), _DESIGN.trait)


def association_scan_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every stored variant against caffeine consumption, adjusted for sex and recorded population."""
    matrix = load_matrix_with_traits(spark, data_dir)
    return linear_scan(
        matrix, _DESIGN.trait, _DESIGN.covariates, intercept_per="super_population"
    ).drop(*_SUMS)


def association_scan_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every cleaned variant against caffeine consumption, adjusted for sex and three principal components."""
    matrix = load_cleaned_matrix(spark, data_dir)
    return ancestry_adjusted_scan(
        matrix, principal_components(matrix, _DESIGN.n_ancestry_covariates)
    ).drop(*_SUMS)


def association_lead_variants(
    spark: SparkSession, data_dir: str, distance: int = 500_000
) -> DataFrame:
    """Return the lead variants of the ancestry-adjusted scan: those with the smallest p-value within `distance`."""
    return scan_results.find_lead_variants(
        association_scan_ancestry(spark, data_dir), distance
    )


def rare_variant_burden(
    spark: SparkSession, data_dir: str, region_length: int = 1_000_000
) -> DataFrame:
    """Run per-region burden tests on variants below the study's frequency threshold, adjusted for sex and ancestry."""
    cleaned = load_cleaned_matrix(spark, data_dir)
    calls = cleaned.calls.annotate_samples(
        principal_components(cleaned, _DESIGN.n_ancestry_covariates).scores
    )
    max_alt_freq = _DESIGN.thresholds.min_alt_freq
    return burden_scan(
        calls, _DESIGN.trait, _DESIGN.adjustments, region_length, max_alt_freq
    ).drop("t_stat")


def association_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every stored variant stratified by population, to check whether effects hold independently of ancestry."""
    matrix = load_matrix_with_traits(spark, data_dir)
    return linear_scan(matrix, _DESIGN.trait, within="super_population").drop(
        *_SUMS, "t_stat"
    )


def association_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each variant's per-population effects in a meta-analysis and report their heterogeneity."""
    return scan_results.run_meta_analysis(association_by_population(spark, data_dir))


def association_scan_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every stored variant against the binary trait `purple_hair`, adjusted for sex."""
    return logistic_scan(
        load_matrix_with_traits(spark, data_dir), "purple_hair", _DESIGN.covariates
    )


def manhattan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Manhattan plot points for the unadjusted scan."""
    scan, offsets = run_concurrently(
        spark,
        lambda: association_scan_unadjusted(spark, data_dir),
        lambda: scan_results.contig_offsets(read_table(spark, data_dir, "variants")),
    )
    return scan_results.compute_manhattan_points(scan, offsets)


def manhattan_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the Manhattan points for plotting, keeping all significant points."""
    return scan_results.downsample_manhattan_points(manhattan_points(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q-Q plot points (observed vs. expected p-values) for the unadjusted scan."""
    return scan_results.compute_qq_points(association_scan_unadjusted(spark, data_dir))


def confounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genomic inflation before and after adjusting for sex and ancestry."""
    matrix = load_cleaned_matrix(spark, data_dir)
    components = principal_components(matrix, _DESIGN.n_ancestry_covariates)
    unadjusted, adjusted = run_concurrently(
        spark,
        lambda: scan_results.compute_genomic_inflation(
            packed_linear_scan(components.packed, matrix.samples, _DESIGN.trait)
        ),
        lambda: scan_results.compute_genomic_inflation(
            ancestry_adjusted_scan(matrix, components)
        ),
    )
    return unadjusted.selectExpr("'unadjusted' AS model", "*").union(
        adjusted.selectExpr("'adjusted' AS model", "*")
    )


def association_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the covariate-adjusted scan for multiple testing and flag variants that pass the FDR threshold."""
    return scan_results.adjust_for_multiple_tests(
        association_scan_covariates(spark, data_dir)
    )
