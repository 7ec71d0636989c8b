"""Quality metrics for each sample, variant and allele of a genotype matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import (
    alt_frequency,
    call_aggregates,
    dosage,
    genotype_class,
    is_het,
)
from quadrel.functions.genome import AUTOSOMES, VARIANT_KEY, allele_type, is_biallelic
from quadrel.functions.hardy_weinberg import (
    expected_het_frequency,
    hardy_weinberg_p_value,
)
from quadrel.operators.matrix import Aggregates, GenotypeMatrix
from quadrel.scaling import materialize

CALL_COLUMNS = ["n_called", "n_not_called", "n_filtered", "call_rate"]

_STATISTICS = {"mean": "avg", "stdev": "stddev_pop", "min": "min", "max": "max"}
_DP_GQ_AGGREGATES = {
    f"{field}_{name}": f"{function}({field})"
    for field in ("dp", "gq")
    for name, function in _STATISTICS.items()
}
_DIPLOID_CLASSES = ("n_hom_ref", "n_het", "n_hom_var")


def compute_sample_metrics(matrix: GenotypeMatrix) -> DataFrame:
    """Compute call counts, call rate, and depth and quality statistics for each sample."""
    summary = matrix.summarise_samples(_build_entry_aggregates())
    return _with_call_rate(summary, matrix.n_variants).select(
        "sample_id", *CALL_COLUMNS, *_DP_GQ_AGGREGATES
    )


def compute_variant_metrics(matrix: GenotypeMatrix) -> DataFrame:
    """Compute call counts, call rate, carrier counts, and depth and quality statistics for each variant."""
    carrier_counts = {
        "n_het": F.count_if(is_het()),
        "n_non_ref": F.count_if(dosage() > 0),
    }
    summary = matrix.summarise_variants(
        _build_entry_aggregates() | carrier_counts
    ).fillna(0, list(carrier_counts))
    columns = [*VARIANT_KEY, *CALL_COLUMNS, *carrier_counts, *_DP_GQ_AGGREGATES]
    return _with_call_rate(summary, matrix.n_samples).select(columns)


def _build_entry_aggregates() -> dict[str, Column]:
    counts = {"n_called": "count(gt)", "n_not_called": "count(*) - count(gt)"}
    return {
        name: F.expr(aggregate)
        for name, aggregate in (counts | _DP_GQ_AGGREGATES).items()
    }


def _with_call_rate(summary: DataFrame, n_possible: int) -> DataFrame:
    return summary.fillna(0, ["n_called", "n_not_called"]).selectExpr(
        "*",
        f"{n_possible} - n_called - n_not_called AS n_filtered",
        f"try_divide(n_called, {n_possible}) AS call_rate",
    )


def run_hwe_tests(matrix: GenotypeMatrix, also: Aggregates | None = None) -> DataFrame:
    """Compute call counts, allele frequency, the Hardy-Weinberg test and any `also` counts for each variant."""
    aggregates = call_aggregates() | dict(also or {})
    return with_hwe_test(
        matrix.summarise_variants(aggregates).fillna(0, list(aggregates))
    )


def with_hwe_test(call_counts: DataFrame) -> DataFrame:
    """Add `alt_freq`, `het_freq_hwe` and `p_value_hwe` to `call_aggregates` rows. Only biallelic sites are tested."""
    is_testable = is_biallelic()
    return call_counts.withColumns(
        {
            "alt_freq": alt_frequency(),
            "het_freq_hwe": F.when(
                is_testable, expected_het_frequency(*_DIPLOID_CLASSES)
            ),
            "p_value_hwe": F.when(
                is_testable, hardy_weinberg_p_value(*_DIPLOID_CLASSES)
            ),
        }
    )


def count_alleles(matrix: GenotypeMatrix) -> DataFrame:
    """Compute the count, frequency and homozygote count of each variant's alleles, including unobserved ones."""
    calls = matrix.entries.filter("gt IS NOT NULL").selectExpr(
        *VARIANT_KEY, "get(gt, 0) AS one", "get(gt, 1) AS other"
    )
    # Each variant collects one element per distinct genotype. Variants have few alleles, so the list stays small.
    genotype_counts = (
        calls.groupBy(*VARIANT_KEY, "one", "other")
        .agg(F.count("*").alias("n"))
        .groupBy(VARIANT_KEY)
        .agg(F.expr("collect_list(struct(one, other, n)) AS calls"))
    )

    def sum_over_calls(call_expr: str) -> str:
        return f"coalesce(aggregate(calls, 0L, (total, call) -> total + call.n * ({call_expr})), 0)"

    return (
        matrix.variants.join(genotype_counts, VARIANT_KEY, "left")
        .selectExpr(
            "*",
            "posexplode(array_prepend(split(alt_alleles, ','), ref_allele)) AS (allele_no, allele)",
        )
        .selectExpr(
            "*",
            sum_over_calls(
                "int(call.one <=> allele_no) + int(call.other <=> allele_no)"
            )
            + " AS allele_count",
            sum_over_calls("if(call.other IS NULL, 1, 2)") + " AS allele_total",
            sum_over_calls("int(call.one <=> allele_no AND call.other <=> allele_no)")
            + " AS homozygote_count",
        )
        .selectExpr(
            *VARIANT_KEY,
            "allele_no",
            "allele",
            "allele_count",
            "allele_total",
            "try_divide(allele_count, allele_total) AS allele_freq",
            "homozygote_count",
        )
    )


def compute_sample_allele_metrics(matrix: GenotypeMatrix) -> DataFrame:
    """Compute each sample's call counts by genotype class, alternate allele counts by type, and QC ratios."""
    class_counts = {
        f"n_{name}": f"sum(if(genotype_class = '{name}', n, 0))"
        for name in ("hom_ref", "het", "hom_var")
    }
    type_counts = {
        f"n_{type_name}": f"sum(n * (int(one_kind <=> '{type_name}') + int(other_kind <=> '{type_name}')))"
        for type_name in ("insertion", "deletion", "transition", "transversion")
    }
    counts = class_counts | type_counts
    sample_counts = (
        matrix.entries.filter("gt IS NOT NULL")
        .withColumns(
            {"one": _get_called_alt_allele(0), "other": _get_called_alt_allele(1)}
        )
        .groupBy(
            "sample_id",
            genotype_class().alias("genotype_class"),
            allele_type("one").alias("one_kind"),
            allele_type("other").alias("other_kind"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("sample_id")
        .agg(*(F.expr(f"{aggregate} AS {name}") for name, aggregate in counts.items()))
    )
    return (
        _count_singletons(matrix)
        .join(sample_counts, "sample_id", "left")
        .fillna(0, [*counts, "n_singleton"])
        .selectExpr(
            "sample_id",
            *class_counts,
            "n_het + n_hom_var AS n_non_ref",
            "n_transition + n_transversion AS n_snp",
            *type_counts,
            "n_singleton",
            "try_divide(n_transition, n_transversion) AS r_ti_tv",
            "try_divide(n_het, n_hom_var) AS r_het_hom_var",
            "try_divide(n_insertion, n_deletion) AS r_insertion_deletion",
        )
    )


def infer_sex(
    matrix: GenotypeMatrix, min_het_ratio: float = 0.25, min_calls: int = 20
) -> DataFrame:
    """Return each sample with `het_ratio` (X heterozygosity over autosomal heterozygosity) and `inferred_female`.

    The ratio is near 0 with one X chromosome and near 1 with two. It is null with fewer than `min_calls` calls on X.
    """
    regions = {
        "x": F.expr("contig = 'X'"),
        "autosomal": F.col("contig").isin(AUTOSOMES),
    }
    counts = {}
    for name, in_region in regions.items():
        counts[f"n_{name}_calls"] = F.count_if(in_region & F.isnotnull("gt"))
        counts[f"n_{name}_het"] = F.count_if(in_region & is_het())
    ratio = "try_divide(n_x_het * n_autosomal_calls, n_x_calls * n_autosomal_het)"
    return (
        matrix.summarise_samples(counts)
        .fillna(0, list(counts))
        .selectExpr("*", f"if(n_x_calls >= {min_calls}, {ratio}, NULL) AS het_ratio")
        .selectExpr("*", f"het_ratio >= {min_het_ratio} AS inferred_female")
    )


def _get_called_alt_allele(gt_index: int) -> Column:
    """Return the allele string at `gt_index` of a call, or null if it is not an alternate allele."""
    allele_no = f"get(gt, {gt_index})"
    return F.expr(
        f"""CASE WHEN {allele_no} = 1 THEN substring_index(alt_alleles, ',', 1)
                           WHEN {allele_no} > 1 THEN split_part(alt_alleles, ',', {allele_no}) END"""
    )


def _count_singletons(matrix: GenotypeMatrix) -> DataFrame:
    """Count each sample's singletons (alternate alleles seen once in the cohort). The count is null if it has none.

    Samples get a numeric surrogate key first, because aggregating the string id would force a sort-based aggregation.
    """
    indexed_samples = materialize(
        matrix.samples.select(
            "sample_id", F.monotonically_increasing_id().alias("carrier")
        )
    )
    singletons = (
        matrix.entries.selectExpr(*VARIANT_KEY, "sample_id", "explode(gt) AS allele_no")
        .filter("allele_no > 0")
        .join(matrix.sample_side(indexed_samples), "sample_id")
        .groupBy(*VARIANT_KEY, "allele_no")
        .agg(F.count("*").alias("copies"), F.max("carrier").alias("carrier"))
        .filter("copies = 1")
        .groupBy("carrier")
        .agg(F.count("*").alias("n_singleton"))
    )
    return indexed_samples.join(singletons, "carrier", "left").drop("carrier")
