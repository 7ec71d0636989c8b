"""Quality control (QC) queries for the stored matrix, and summaries of the cleaned matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.calls import allele_balance, dosage, genotype_class, is_het
from quadrel.functions.genome import VARIANT_KEY, frequency_bin, panel_frequency
from quadrel.jobs.quality_control import run_quality_control
from quadrel.operators import quality_filters, quality_metrics
from quadrel.operators.summaries import Bins, compute_histogram
from quadrel.plans.inputs import load_cleaned_matrix, load_matrix_with_traits
from quadrel.scaling import materialize
from quadrel.sources.matrix_store import read_matrix
from quadrel.sources.tables import read_table
from quadrel.storage import create_scratch_folder


def sample_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, depth and genotype quality for each sample."""
    return quality_metrics.compute_sample_metrics(read_matrix(spark, data_dir))


def sample_allele_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genotype classes and alternate allele types per sample to help detect contamination and calling errors."""
    return quality_metrics.compute_sample_allele_metrics(read_matrix(spark, data_dir))


def sample_qc_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of sample call rate (0.88 to 1) and mean genotype quality (10 to 70) for choosing thresholds."""
    matrix = read_matrix(spark, data_dir)
    aggs = {"n_called": F.count("gt"), "gq_total": F.sum("gq"), "n_gq": F.count("gq")}
    sample_stats = materialize(matrix.summarise_samples(aggs).fillna(0, ["n_called"]))
    call_rate_hist = compute_histogram(
        sample_stats, Bins(0.88, 1), "n_called", str(matrix.n_variants)
    )
    gq_hist = compute_histogram(sample_stats, Bins(10, 70), "gq_total", "n_gq")
    return call_rate_hist.selectExpr("'call_rate' AS metric", "*").union(
        gq_hist.selectExpr("'gq_mean' AS metric", "*")
    )


def sample_sex_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sex inferred from X chromosome calls with recorded sex. A mismatch suggests a sample swap."""
    samples = quality_metrics.infer_sex(load_matrix_with_traits(spark, data_dir))
    mismatch = F.expr("inferred_female != is_female AS mismatch")
    return samples.select(
        "sample_id", "n_x_calls", "het_ratio", "inferred_female", "is_female", mismatch
    )


def variant_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, carrier counts, depth and genotype quality for each variant."""
    return quality_metrics.compute_variant_metrics(read_matrix(spark, data_dir))


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allele count, frequency and homozygote count for each allele of each variant."""
    return quality_metrics.count_alleles(read_matrix(spark, data_dir))


def hwe_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Hardy-Weinberg exact test result and diploid genotype counts for each variant."""
    hwe_results = quality_metrics.run_hwe_tests(read_matrix(spark, data_dir))
    return hwe_results.select(
        *VARIANT_KEY, "n_hom_ref", "n_het", "n_hom_var", "het_freq_hwe", "p_value_hwe"
    )


def filter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the depth and call rate filter, and report each sample's QC status and remaining entry count."""
    filtered_matrix, qc_status = quality_filters.filter_samples(
        read_matrix(spark, data_dir)
    )
    entry_counts = filtered_matrix.entries.groupBy("sample_id").agg(
        F.count("*").alias("n_left")
    )
    return qc_status.join(entry_counts, "sample_id", "left").selectExpr(
        "sample_id",
        "dp_mean",
        "call_rate",
        "kept",
        "coalesce(n_left, 0) AS n_entries_after",
    )


def filter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls whose allele balance is consistent with their genotype."""
    return (
        read_table(spark, data_dir, "genotypes")
        .filter(quality_filters.is_balanced())
        .select(
            *VARIANT_KEY,
            "sample_id",
            genotype_class().alias("genotype_class"),
            dosage().alias("dosage"),
            allele_balance().alias("balance"),
        )
    )


def unbalanced_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of entries that fail the allele balance filter among samples that pass QC.

    The counts are aggregated in the same pass as sample QC.
    """
    qc_status = quality_filters.evaluate_samples(
        read_matrix(spark, data_dir), also=quality_filters.balance_aggregates()
    )
    return quality_filters.balance_summary(qc_status.filter("kept"))


def filter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the frequency and Hardy-Weinberg filter, and report each variant's QC status and remaining entry count."""
    filtered_matrix, qc_status = quality_filters.filter_variants(
        read_matrix(spark, data_dir)
    )
    entry_counts = filtered_matrix.entries.groupBy(VARIANT_KEY).agg(
        F.count("*").alias("n_left")
    )
    return qc_status.join(entry_counts, VARIANT_KEY, "left").selectExpr(
        *VARIANT_KEY, "alt_freq", "verdict", "coalesce(n_left, 0) AS n_entries_after"
    )


def matrix_quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sample, call and variant filters, store the cleaned matrix and return its variants."""
    cleaned_matrix, _ = run_quality_control(
        read_matrix(spark, data_dir), create_scratch_folder(spark, "cleaned")
    )
    return cleaned_matrix.variants.selectExpr(
        *VARIANT_KEY,
        f"{cleaned_matrix.n_samples}L AS n_samples",
        *quality_filters.VARIANT_METRICS,
    )


def het_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heterozygous calls per population and chromosome in the cleaned matrix."""
    matrix = load_cleaned_matrix(spark, data_dir)
    populations = matrix.samples.select("sample_id", "super_population")
    return (
        matrix.summarise_groups(
            {"n_het": F.count_if(is_het())}, populations, ["super_population"]
        )
        .groupBy("super_population", "contig")
        .agg(F.sum("n_het").alias("n_het"))
    )


def quality_by_af_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean genotype quality and depth in the cleaned matrix by VCF allele frequency bin and `purple_hair`."""
    matrix = load_cleaned_matrix(spark, data_dir)
    aggs = {
        "n": F.count("*"),
        "gq": F.sum("gq"),
        "n_gq": F.count("gq"),
        "dp": F.sum("dp"),
        "n_dp": F.count("dp"),
    }
    af_bins = matrix.calls.variants.select(
        *VARIANT_KEY, frequency_bin(panel_frequency()).alias("af_bin")
    )
    return (
        matrix.summarise_groups(
            aggs, matrix.samples.select("sample_id", "purple_hair"), ["purple_hair"]
        )
        .join(af_bins, VARIANT_KEY)
        .groupBy("af_bin", "purple_hair")
        .agg(
            F.expr("sum(n) AS n_entries"),
            F.expr("try_divide(sum(gq), sum(n_gq)) AS mean_gq"),
            F.expr("try_divide(sum(dp), sum(n_dp)) AS mean_dp"),
        )
    )
