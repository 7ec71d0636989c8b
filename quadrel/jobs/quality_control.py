"""Run quality control (QC) on a genotype matrix once and save the result for downstream analyses."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.quality_filters import (
    VARIANT_METRICS,
    Thresholds,
    filter_samples_and_calls,
    evaluate_variants,
)
from quadrel.scaling import materialize, run_concurrently
from quadrel.sources.matrix_store import publish_matrix

_log = logging.getLogger(__name__)


def run_quality_control(
    matrix: GenotypeMatrix, output: str, thresholds: Thresholds = Thresholds()
) -> tuple[GenotypeMatrix, DataFrame]:
    """Publish and return the cleaned matrix and the `funnel` table of counts remaining after each filter."""
    filtered, sample_qc = filter_samples_and_calls(matrix, thresholds)
    variant_qc = materialize(evaluate_variants(filtered, thresholds)).withColumn(
        "kept", F.expr("verdict = 'kept'")
    )
    agg_exprs = (
        "count(*)",
        "count_if(kept)",
        "coalesce(sum(n_entries), 0)",
        "coalesce(sum(n_entries * int(kept)), 0)",
    )
    (n_samples, samples_kept, n_entries, entries_after_sample_qc), (
        n_variants,
        variants_kept,
        entries_after_call_qc,
        entries_after_variant_qc,
    ) = run_concurrently(
        matrix.spark,
        *(qc_df.selectExpr(*agg_exprs).first for qc_df in (sample_qc, variant_qc))
    )
    counts = {
        "step": ["input", "sample filter", "call filter", "variant filter"],
        "n_samples": [n_samples, samples_kept, samples_kept, samples_kept],
        "n_variants": [n_variants, n_variants, n_variants, variants_kept],
        "n_entries": [
            n_entries,
            entries_after_sample_qc,
            entries_after_call_qc,
            entries_after_variant_qc,
        ],
    }
    for step in zip(*counts.values()):
        _log.info("After %s: %d samples, %d variants, %d entries.", *step)

    site_columns = matrix.variants.drop(*VARIANT_METRICS).columns
    variants = variant_qc.filter("kept").select(*site_columns, *VARIANT_METRICS)
    cleaned = filtered.with_samples(
        filtered.samples.select(matrix.samples.columns)
    ).keep_variants(variants)
    funnel = matrix.spark.createDataFrame(pa.table(counts)).coalesce(1)
    return publish_matrix(cleaned, output, funnel=funnel), funnel
