"""Exploratory queries over the genotype matrix and the phenotype registry."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.calls import (
    alt_frequency,
    call_aggregates,
    dosage,
    genotype_class,
)
from quadrel.functions.genome import (
    VARIANT_KEY,
    frequency_bin,
    genome_order,
    panel_frequency,
)
from quadrel.operators.ranking import get_top_n_rows, rank
from quadrel.operators.summaries import (
    Bins,
    compute_discrete_quantiles,
    compute_histogram,
    compute_numeric_summary,
)
from quadrel.plans.inputs import TRAITS, load_matrix_with_traits
from quadrel.sources.matrix_store import read_matrix
from quadrel.sources.tables import read_table


def matrix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows, samples and variants, and the called, missing and filtered matrix cells."""
    matrix = read_matrix(spark, data_dir)
    tables_to_count = {
        "n_phenotype_rows": read_table(spark, data_dir, "phenotypes"),
        "n_samples": matrix.samples,
        "n_variants": matrix.variants,
    }
    row_counts = (
        table.selectExpr("count(*)").scalar().alias(name)
        for name, table in tables_to_count.items()
    )
    return (
        matrix.entries.selectExpr(
            "count(gt) AS n_called", "count(*) - count(gt) AS n_missing"
        )
        .select(*row_counts, "n_called", "n_missing")
        .selectExpr("*", "n_samples * n_variants - n_called - n_missing AS n_filtered")
    )


def matrix_key_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` variant keys in genome order and the first `n` sample keys."""
    matrix = read_matrix(spark, data_dir)
    variants = get_top_n_rows(matrix.variants.select(VARIANT_KEY), genome_order(), n)
    samples = get_top_n_rows(matrix.samples, ["sample_id"], n)
    return variants.selectExpr(
        "'variant' AS axis",
        "place",
        f"concat_ws(':', {', '.join(VARIANT_KEY)}) AS key_text",
    ).unionByName(
        samples.selectExpr("'sample' AS axis", "place", "sample_id AS key_text")
    )


def annotate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort sample with its traits and registry match status (matched, absent or conflict)."""
    return load_matrix_with_traits(spark, data_dir).samples.select(
        "sample_id", "match_status", *TRAITS
    )


def _summarise_registry_and_cohort(
    spark: SparkSession, data_dir: str, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `summarise` to the raw registry and to the cohort samples, and union the results with a `scope` column."""
    registry = summarise(read_table(spark, data_dir, "phenotypes")).selectExpr(
        "'registry' AS scope", "*"
    )
    cohort = summarise(load_matrix_with_traits(spark, data_dir).samples).selectExpr(
        "'cohort' AS scope", "*"
    )
    return registry.unionByName(cohort)


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count individuals per population, for the full registry and for the genotyped samples."""
    return _summarise_registry_and_cohort(
        spark,
        data_dir,
        lambda df: df.groupBy("super_population").agg(F.count("*").alias("n")),
    )


def caffeine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of caffeine consumption, for the full registry and for the genotyped samples."""
    return _summarise_registry_and_cohort(
        spark, data_dir, lambda df: compute_numeric_summary(df, "caffeine_consumption")
    )


def allele_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count variants by reference allele and first alternate allele, ranked by descending count."""
    pair_counts = (
        read_table(spark, data_dir, "variants")
        .groupBy(
            "ref_allele", F.expr("substring_index(alt_alleles, ',', 1) AS alt_allele")
        )
        .agg(F.count("*").alias("n"))
    )
    return rank(pair_counts, [F.desc("n"), "ref_allele", "alt_allele"]).rows


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a read depth histogram over all entries, with 30 bins from 0 to 30 plus underflow and overflow bins."""
    histogram = compute_histogram(
        read_table(spark, data_dir, "genotypes"), Bins(0, 30, 30), "dp"
    )
    return histogram.selectExpr(
        "bin", "int(bin_start) AS bin_start", "int(bin_end) AS bin_end", "n"
    )


def call_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample 5%, 50% and 95% quantiles of read depth and genotype quality, which are robust to outliers."""
    metrics = read_table(spark, data_dir, "genotypes").unpivot(
        "sample_id", ["dp", "gq"], "metric", "value"
    )
    return compute_discrete_quantiles(
        metrics,
        ["sample_id", "metric"],
        "value",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )


def entries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the matrix to one row per entry, with its variant and sample fields."""
    entries = load_matrix_with_traits(spark, data_dir).flatten(
        ["rsid", panel_frequency().alias("panel_af")], TRAITS
    )
    call_cols = [
        genotype_class().alias("genotype_class"),
        dosage().alias("dosage"),
        "dp",
        "gq",
    ]
    return entries.select(
        *VARIANT_KEY, "sample_id", "rsid", "panel_af", *call_cols, *TRAITS
    )


def population_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's alternate allele frequency per population. Differences confound an unadjusted scan."""
    matrix = load_matrix_with_traits(spark, data_dir)
    populations = matrix.samples.select("sample_id", "super_population")
    return (
        matrix.summarise_groups(call_aggregates(), populations, ["super_population"])
        .filter("n_called > 0")
        .select(
            *VARIANT_KEY, "super_population", "n_called", "allele_total", "alt_count"
        )
        .withColumn("alt_freq", alt_frequency())
    )


def af_bin_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count variants by panel allele frequency bin (from the source file) and observed cohort frequency bin."""
    panel_bin = frequency_bin(panel_frequency())
    cohort_bin = frequency_bin(alt_frequency())
    return (
        read_matrix(spark, data_dir)
        .summarise_variants(call_aggregates())
        .groupBy(panel_bin.alias("panel_bin"), cohort_bin.alias("cohort_bin"))
        .agg(F.count("*").alias("n_variants"))
    )
