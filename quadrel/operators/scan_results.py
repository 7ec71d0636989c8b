"""Post-processing for association scans: plot data, genomic inflation and multiple-testing correction.

A *scan* is any DataFrame with the variant key and `p_value`. Untested variants (null `p_value`) are excluded.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.functions.distributions import (
    p_value_to_chi_square,
    neg_log10,
    normal_p_value,
)
from quadrel.functions.genome import VARIANT_KEY, contig_rank
from quadrel.operators.ranking import Ranking, rank
from quadrel.scaling import broadcast_measured, materialize

GENOME_WIDE_SIGNIFICANCE = 5e-8

# The median of the chi-square distribution with one degree of freedom.
_CHI2_NULL_MEDIAN = 0.4549364231


def _select_tested_variants(scan: DataFrame) -> DataFrame:
    return scan.filter("p_value IS NOT NULL").select(*VARIANT_KEY, "p_value")


def _rank_by_p_value(scan: DataFrame) -> Ranking:
    # Materialize first: a p-value recomputed after executor loss may differ in its last bit and change sort range.
    return rank(materialize(_select_tested_variants(scan)), ["p_value", *VARIANT_KEY])


def contig_offsets(variants: DataFrame) -> DataFrame:
    """Return each `contig` with its cumulative genome `offset`, using its maximum variant position as its length."""
    lengths = variants.groupBy("contig").agg(F.max("pos").alias("length"))
    offset = F.sum("length").over(Window.orderBy(contig_rank(), "contig")) - F.col(
        "length"
    )
    return broadcast_measured(
        materialize(lengths.select("contig", offset.alias("offset")))
    )


def compute_manhattan_points(scan: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return `genome_pos`, `neg_log10_p` and a genome-wide `significant` flag for each tested variant."""
    return (
        _select_tested_variants(scan)
        .join(offsets, "contig")
        .select(
            *VARIANT_KEY,
            F.expr("pos + offset AS genome_pos"),
            neg_log10("p_value").alias("neg_log10_p"),
            F.expr(f"p_value < {GENOME_WIDE_SIGNIFICANCE} AS significant"),
        )
    )


def downsample_manhattan_points(
    points: DataFrame, n_x_bins: int = 500, y_bins_per_unit: int = 10
) -> DataFrame:
    """Keep all significant points, plus the highest non-significant point in each cell of a grid over the plot."""
    points = materialize(points)
    (max_genome_pos,) = points.selectExpr("coalesce(max(genome_pos), 1)").first()
    columns = [*VARIANT_KEY, "genome_pos", "neg_log10_p"]
    downsampled = (
        points.filter("NOT significant")
        .groupBy(
            F.expr(
                f"CAST(genome_pos - 1 AS decimal(20)) * {n_x_bins} div {max_genome_pos}"
            ),
            F.expr(f"floor({y_bins_per_unit} * neg_log10_p)"),
        )
        .agg(
            F.max_by(F.struct(*columns), F.struct("neg_log10_p", *VARIANT_KEY)).alias(
                "point"
            )
        )
        .select("point.*")
    )
    return points.filter("significant").select(columns).unionByName(downsampled)


def compute_qq_points(scan: DataFrame) -> DataFrame:
    """Return `observed` and `expected` -log10 p-values for a Q-Q plot, with `place` as the ascending p-value rank."""
    ranking = _rank_by_p_value(scan)
    return ranking.rows.select(
        "place",
        neg_log10("p_value").alias("observed"),
        neg_log10(f"place / {ranking.count + 1}").alias("expected"),
    )


def compute_genomic_inflation(scan: DataFrame) -> DataFrame:
    """Return one row with the exact `median_p` and the genomic `inflation` factor (1 for an unconfounded scan)."""
    ranking = _rank_by_p_value(scan)
    n_significant, median_p = ranking.rows.select(
        F.expr(f"count_if(p_value < {GENOME_WIDE_SIGNIFICANCE})"),
        ranking.median("p_value"),
    ).first()
    inflation_factor = (
        None
        if median_p is None
        else p_value_to_chi_square(median_p) / _CHI2_NULL_MEDIAN
    )
    return scan.sparkSession.createDataFrame(
        pa.table(
            {
                "n_tests": [ranking.count],
                "n_significant": [n_significant],
                "median_p": pa.array([median_p], pa.float64()),
                "inflation": pa.array([inflation_factor], pa.float64()),
            }
        )
    )


def adjust_for_multiple_tests(
    scan: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add `p_bonferroni`, the Benjamini-Hochberg `q_value` and a `discovery` flag (q <= `false_discovery_rate`)."""
    ranking = _rank_by_p_value(scan)
    # Dividing first keeps the factor in [1, count], so the q-value stays between p and its Bonferroni-adjusted value.
    scaled_p_value = F.expr(f"p_value * ({ranking.count} / place)")
    return ranking.with_minimum_onwards("q_value", scaled_p_value).selectExpr(
        *VARIANT_KEY,
        "p_value",
        f"least(p_value * {ranking.count}, 1D) AS p_bonferroni",
        "q_value",
        f"q_value <= {false_discovery_rate} AS discovery",
    )


def find_lead_variants(scan: DataFrame, distance: int = 500_000) -> DataFrame:
    """Return the variants with the smallest p-value within `distance`, breaking ties by lowest position.

    Each row has `beta`, a `significant` flag and counts of nearby variants, including the lead itself. Positions are
    binned by `distance` and only each bin's top variant is a candidate, so a variant joins at most three candidates.
    """
    tested = scan.filter("p_value IS NOT NULL")
    sort_key = F.struct("p_value", *VARIANT_KEY[1:], "beta").alias("variant")
    variants = materialize(
        tested.select("contig", F.expr(f"pos div {distance + 1} AS stretch"), sort_key)
    )
    candidates = variants.groupBy("contig", "stretch").agg(
        F.min("variant").alias("lead")
    )
    return (
        candidates.withColumn(
            "stretch", F.expr("explode(sequence(stretch - 1, stretch + 1))")
        )
        .join(variants, ["contig", "stretch"])
        .filter(f"abs(variant.pos - lead.pos) <= {distance}")
        .groupBy("contig", "lead")
        .agg(
            F.expr("count_if(variant < lead) AS n_better"),
            F.expr("count(*) AS n_near"),
            F.expr(
                f"count_if(variant.p_value < {GENOME_WIDE_SIGNIFICANCE}) AS n_significant"
            ),
        )
        .filter("n_better = 0")
        .select(
            "*",
            "lead.*",
            F.expr(f"lead.p_value < {GENOME_WIDE_SIGNIFICANCE} AS significant"),
        )
        .select(
            *VARIANT_KEY, "beta", "p_value", "significant", "n_near", "n_significant"
        )
    )


def run_meta_analysis(scans: DataFrame) -> DataFrame:
    """Pool each variant's `beta` and `standard_error` across disjoint sample groups by inverse-variance weighting.

    `i_squared` is the fraction of between-group variation not explained by chance (Higgins and Thompson 2002).
    """
    weight = "pow(standard_error, -2)"
    return (
        scans.filter("beta IS NOT NULL")
        .groupBy(VARIANT_KEY)
        .agg(
            F.expr("count(*) AS n_groups"),
            F.expr("sum(n) AS n"),
            *(
                F.expr(f"sum({weight} * pow(beta, {power})) AS moment_{power}")
                for power in range(3)
            ),
        )
        .selectExpr("*", "moment_2 - moment_1 * moment_1 / moment_0 AS cochran_q")
        .selectExpr(
            *VARIANT_KEY,
            "n_groups",
            "n",
            "moment_1 / moment_0 AS beta",
            "pow(moment_0, -0.5) AS standard_error",
            "if(n_groups > 1, 1 - (n_groups - 1) / greatest(cochran_q, n_groups - 1), NULL) AS i_squared",
        )
        .withColumn("p_value", normal_p_value("beta / standard_error"))
    )
