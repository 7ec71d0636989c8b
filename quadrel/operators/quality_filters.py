"""Quality control filters for a genotype matrix, applied to samples, then calls, then variants.

Order matters: samples are evaluated on all their entries, and variants on the calls that pass the first two filters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import (
    allele_balance,
    call_aggregates,
    dosage,
    is_het,
    total_reads,
)
from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.matrix import Aggregates, GenotypeMatrix, alias_columns
from quadrel.operators.quality_metrics import run_hwe_tests, with_hwe_test
from quadrel.scaling import materialize, measure_size, run_concurrently

VARIANT_METRICS = ["n_called", "alt_freq", "p_value_hwe"]


@dataclass(frozen=True)
class Thresholds:
    """Filter thresholds. Sample and call thresholds are inclusive; the two variant thresholds are exclusive."""

    min_mean_depth: float = 4
    min_call_rate: float = 0.97
    max_hom_ref_balance: float = 0.1
    min_het_balance: float = 0.25
    max_het_balance: float = 0.75
    min_hom_var_balance: float = 0.9
    min_alt_freq: float = 0.01
    min_p_value_hwe: float = 1e-6


def is_balanced(
    thresholds: Thresholds = Thresholds(), max_ad_length: int | None = None
) -> Column:
    """Return whether an entry's allele balance is consistent with its call, or null if either is missing."""
    balance = allele_balance(max_ad_length)
    alt_dosage = dosage()
    return (
        F.when(
            is_het(),
            balance.between(thresholds.min_het_balance, thresholds.max_het_balance),
        )
        .when(alt_dosage == 0, balance <= thresholds.max_hom_ref_balance)
        .when(alt_dosage > 0, balance >= thresholds.min_hom_var_balance)
    )


def balance_aggregates(thresholds: Thresholds = Thresholds()) -> dict[str, Column]:
    """Return the aggregates used by `balance_summary`. An entry with no reads fails, even if it has no call."""
    balanced = is_balanced(thresholds)
    return {
        "n_passed": F.count_if(balanced),
        "n_failed": F.count_if(F.coalesce(~balanced, total_reads() == 0)),
    }


def balance_summary(samples: DataFrame) -> DataFrame:
    """Return a one-row summary of the call filter's effect on samples evaluated with `balance_aggregates`.

    Entries that cannot be evaluated are also removed, so `fraction_removed` is at least `fraction_failed`.
    """
    totals = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_entries", "n_passed", "n_failed")
    )
    return samples.selectExpr(*totals).selectExpr(
        "*",
        "n_entries - n_passed - n_failed AS n_unknown",
        "try_divide(n_failed, n_entries) AS fraction_failed",
        "try_divide(n_entries - n_passed, n_entries) AS fraction_removed",
    )


def evaluate_samples(
    matrix: GenotypeMatrix,
    thresholds: Thresholds = Thresholds(),
    also: Aggregates | None = None,
) -> DataFrame:
    """Compute `n_entries`, `dp_mean`, `call_rate`, `kept` and any `also` aggregates for each sample in one pass."""
    return _with_sample_verdict(
        _compute_sample_metrics(matrix, also), matrix.n_variants, thresholds
    )


def _compute_sample_metrics(
    matrix: GenotypeMatrix, also: Aggregates | None
) -> DataFrame:
    aggregates = {
        "n_entries": F.count("*"),
        "n_called": F.count("gt"),
        "dp_mean": F.avg("dp"),
    } | dict(also or {})
    return matrix.summarise_samples(aggregates).fillna(0, ["n_entries", "n_called"])


def _with_sample_verdict(
    sample_metrics: DataFrame, n_variants: int, thresholds: Thresholds
) -> DataFrame:
    call_rate = f"try_divide(n_called, {n_variants})"
    passes_qc = f"dp_mean >= {thresholds.min_mean_depth} AND {call_rate} >= {thresholds.min_call_rate}"
    return sample_metrics.withColumns(
        {"call_rate": F.expr(call_rate), "kept": F.expr(f"({passes_qc}) IS TRUE")}
    )


def evaluate_variants(
    matrix: GenotypeMatrix, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each variant with its test results and a `verdict`: `rare`, `untestable`, `disequilibrium` or `kept`."""
    return run_hwe_tests(matrix, also={"n_entries": F.count("*")}).withColumn(
        "verdict", _variant_verdict(thresholds)
    )


def _variant_verdict(thresholds: Thresholds) -> Column:
    return F.expr(f"""
        CASE WHEN (alt_freq > {thresholds.min_alt_freq}) IS NOT TRUE THEN 'rare'
             WHEN p_value_hwe > {thresholds.min_p_value_hwe} THEN 'kept'
             WHEN p_value_hwe IS NULL THEN 'untestable'
             ELSE 'disequilibrium' END""")


def _materialize_sample_verdicts(
    matrix: GenotypeMatrix, thresholds: Thresholds, also: Aggregates | None
) -> DataFrame:
    sample_metrics, n_variants = run_concurrently(
        matrix.spark,
        lambda: materialize(_compute_sample_metrics(matrix, also)),
        lambda: matrix.n_variants,
    )
    return _with_sample_verdict(sample_metrics, n_variants, thresholds)


def filter_samples(
    matrix: GenotypeMatrix, thresholds: Thresholds = Thresholds()
) -> tuple[GenotypeMatrix, DataFrame]:
    """Drop samples with low depth or call rate. Return the filtered matrix and the `evaluate_samples` result."""
    sample_qc = _materialize_sample_verdicts(matrix, thresholds, None)
    return (
        matrix.keep_samples(sample_qc.filter("kept").select(matrix.samples.columns)),
        sample_qc,
    )


def filter_samples_and_calls(
    matrix: GenotypeMatrix,
    thresholds: Thresholds = Thresholds(),
    also: Aggregates | None = None,
) -> tuple[GenotypeMatrix, DataFrame]:
    """Like `filter_samples`, but also keep only balanced calls and add the `evaluate_samples` columns to samples."""
    sample_qc = _materialize_sample_verdicts(
        matrix,
        thresholds,
        {"longest_ad": F.expr("max(array_size(ad))"), **(also or {})},
    )
    passing_samples = sample_qc.filter("kept")
    size, max_ad_length = measure_size(passing_samples, F.max("longest_ad"))
    filtered_matrix = matrix.keep_samples(
        passing_samples.drop("kept", "longest_ad"), size
    )
    return filtered_matrix.keep_entries(
        is_balanced(thresholds, max_ad_length)
    ), sample_qc.drop("longest_ad")


def filter_variants(
    matrix: GenotypeMatrix, thresholds: Thresholds = Thresholds()
) -> tuple[GenotypeMatrix, DataFrame]:
    """Keep common variants in Hardy-Weinberg equilibrium. Return the matrix and the `evaluate_variants` result."""
    variant_qc = materialize(evaluate_variants(matrix, thresholds))
    return (
        matrix.keep_variants(
            variant_qc.filter("verdict = 'kept'").select(matrix.variants.columns)
        ),
        variant_qc,
    )


def apply_quality_filters(
    matrix: GenotypeMatrix,
    thresholds: Thresholds = Thresholds(),
    sample_aggregates: Aggregates | None = None,
) -> "CleanedMatrix":
    """Apply all three filters. Passing samples include `sample_aggregates`, computed over their unfiltered entries."""
    calls, _ = filter_samples_and_calls(matrix, thresholds, sample_aggregates)
    return CleanedMatrix(calls, thresholds)


class CleanedMatrix(GenotypeMatrix):
    """The result of `filter_samples_and_calls` after the variant filter. Its variants gain the `VARIANT_MEASURES`.

    Whether a variant stays depends only on its own entries. Summaries by variant therefore judge it in the same
    aggregation and drop it afterwards, which saves a pass over the entries and a join of them to the kept variants.
    """

    def __init__(self, calls: GenotypeMatrix, thresholds: Thresholds):
        self.calls = calls
        self._tallies = call_aggregates()
        self._is_kept = _variant_verdict(thresholds) == "kept"
        self._sites = calls.variants.drop(*VARIANT_METRICS)
        passing_variants = self._kept(
            calls.entries.groupBy(VARIANT_KEY).agg(*alias_columns(self._tallies))
        )
        super().__init__(
            self._sites.join(
                passing_variants.select(*VARIANT_KEY, *VARIANT_METRICS), VARIANT_KEY
            ),
            calls.samples,
            calls.entries.join(passing_variants, VARIANT_KEY, "left_semi"),
            sample_size=calls.sample_size,
        )
        self._samples_are_saved = True

    def summarise_variants(
        self, aggregates: Aggregates, sample_fields: DataFrame | None = None
    ) -> DataFrame:
        requested_aggs = F.struct(*alias_columns(aggregates)).alias("wanted")
        variant_stats = (
            self.calls.entries_with(sample_fields)
            .groupBy(VARIANT_KEY)
            .agg(*alias_columns(self._tallies), requested_aggs)
        )
        return self._sites.join(
            self._kept(variant_stats).select(*VARIANT_KEY, "wanted.*"), VARIANT_KEY
        )

    def summarise_groups(
        self,
        aggregates: Aggregates,
        sample_fields: DataFrame,
        group_cols: Sequence[str],
    ) -> DataFrame:
        requested_aggs = F.struct(*alias_columns(aggregates))
        group_stats = self.calls.summarise_groups(
            self._tallies | {"wanted": requested_aggs}, sample_fields, group_cols
        )
        # Each variant collects one element per sample group, so the list size is bounded by the cohort size.
        variant_stats = group_stats.groupBy(VARIANT_KEY).agg(
            *(F.sum(name).alias(name) for name in self._tallies),
            F.collect_list(F.struct(*group_cols, "wanted")).alias("groups"),
        )
        return (
            self._kept(variant_stats)
            .select(*VARIANT_KEY, F.inline("groups"))
            .select(*VARIANT_KEY, *group_cols, "wanted.*")
        )

    def _kept(self, variant_stats: DataFrame) -> DataFrame:
        return with_hwe_test(variant_stats).filter(self._is_kept)
