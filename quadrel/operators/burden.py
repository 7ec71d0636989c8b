"""Burden tests, which aggregate variants too rare to test individually by region (Morris and Zeggini, 2010)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import alt_frequency, call_aggregates, dosage
from quadrel.functions.genome import VARIANT_KEY, is_biallelic
from quadrel.operators.linear_regression import sparse_linear_scan
from quadrel.operators.matrix import GenotypeMatrix, alias_columns
from quadrel.scaling import materialize


def burden_scan(
    matrix: GenotypeMatrix,
    trait: str,
    covariates: Sequence[str] = (),
    region_length: int = 1_000_000,
    max_alt_freq: float = 0.01,
) -> DataFrame:
    """Regress a trait on each sample's *burden*: its total dosage across the rare variants in a region.

    A variant is rare if it is biallelic with an alternate allele frequency in (0, `max_alt_freq`]. Missing calls
    contribute 0. Returns `contig`, `region_start` (1-based), `n_variants` and the `sparse_linear_scan` results for
    each region with rare variants. Only the few entries that carry a rare allele are shuffled.
    """
    region_key = [
        "contig",
        F.expr(f"pos - (pos - 1) % {region_length} AS region_start"),
    ]
    call_stats = (
        matrix.entries.filter(is_biallelic())
        .groupBy(VARIANT_KEY)
        .agg(*alias_columns(call_aggregates()))
    )
    rare = materialize(
        call_stats.filter(
            (alt_frequency() > 0) & (alt_frequency() <= max_alt_freq)
        ).select(VARIANT_KEY)
    )
    carrier_entries = matrix.keep_entries(dosage() > 0).keep_variants(rare).entries
    burdens = carrier_entries.groupBy(*region_key, "sample_id").agg(
        F.sum(dosage()).alias("amount")
    )
    regions = rare.groupBy(*region_key).agg(F.count("*").alias("n_variants"))
    return sparse_linear_scan(matrix, regions, burdens, trait, covariates)
