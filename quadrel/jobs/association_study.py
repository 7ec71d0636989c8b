"""End-to-end association study, from VCF files and a phenotype table to per-variant test results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrel.jobs.imports import import_vcf
from quadrel.operators.keyed import with_traits
from quadrel.operators.linear_regression import packed_linear_scan
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.pca import Components, principal_components
from quadrel.operators.quality_filters import (
    Thresholds,
    balance_summary,
    balance_aggregates,
    apply_quality_filters,
)
from quadrel.operators.scan_results import (
    contig_offsets,
    compute_manhattan_points,
    compute_qq_points,
)
from quadrel.scaling import run_concurrently, save_all
from quadrel.sources.delimited import read_phenotypes
from quadrel.storage import VersionedFolder, is_folder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyDesign:
    """Study configuration: the trait, covariates, PCA settings, QC thresholds and phenotype sample id column."""

    trait: str = "caffeine_consumption"
    covariates: Sequence[str] = ("is_female",)
    n_components: int = 10
    n_ancestry_covariates: int = 3
    thresholds: Thresholds = Thresholds()
    sample_key: str = "sample_id"

    @property
    def adjustments(self) -> list[str]:
        """SQL expressions for the covariates and the top principal component `scores`.

        A score beyond the matrix's rank defaults to 0, which makes the regression rank-deficient.
        """
        return [
            *self.covariates,
            *(
                f"coalesce(get(scores, {i}), 0)"
                for i in range(self.n_ancestry_covariates)
            ),
        ]


def ancestry_adjusted_scan(
    matrix: GenotypeMatrix, components: Components, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Run an association scan on a trait-annotated matrix, adjusting for covariates and top principal components."""
    samples = matrix.annotate_samples(components.scores).samples
    return packed_linear_scan(
        components.packed, samples, design.trait, design.adjustments
    )


def run_association_study(
    spark: SparkSession,
    base_folder: str,
    design: StudyDesign = StudyDesign(),
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Run the study on the `vcf` and `phenotypes` (TSV) subfolders of `base_folder`.

    Publishes the imported matrix to `matrix`. The following tables are published to `study` and returned:

    - `report`: the sample and variant counts before and after QC, and the fraction of calls failing allele balance;
    - `eigenvalues` and `scores` of the principal components;
    - the `unadjusted` and `adjusted` scans, each with its `_manhattan` and `_qq` plot points.
    """
    if not is_folder(spark, base_folder):
        raise FileNotFoundError(
            f"The study's base folder {base_folder!r} does not exist."
        )
    imported, phenotypes = run_concurrently(
        spark,
        partial(import_vcf, spark, f"{base_folder}/vcf", f"{base_folder}/matrix"),
        partial(
            read_phenotypes,
            spark,
            f"{base_folder}/phenotypes",
            design.sample_key,
            multiline,
        ),
    )
    cleaned, offsets = run_concurrently(
        spark,
        lambda: apply_quality_filters(
            with_traits(imported, phenotypes),
            design.thresholds,
            balance_aggregates(design.thresholds),
        ),
        partial(contig_offsets, imported.variants),
    )
    components = principal_components(cleaned, design.n_components)
    scans = {
        "unadjusted": packed_linear_scan(
            components.packed, cleaned.samples, design.trait
        ),
        "adjusted": ancestry_adjusted_scan(cleaned, components, design),
    }
    summaries = {
        "report": _build_report(
            imported, cleaned, n_variants_kept=components.packed.rows.count()
        ),
        "eigenvalues": components.eigenvalue_table().coalesce(1),
        "scores": components.scores.drop("sample_no"),
    }
    with VersionedFolder(spark, f"{base_folder}/study").publish() as folder:
        table_groups = run_concurrently(
            spark,
            partial(save_all, folder, **summaries),
            *(
                partial(_save_scan_with_plots, folder, name, scan, offsets)
                for name, scan in scans.items()
            ),
        )
    tables = {name: table for group in table_groups for name, table in group.items()}
    _log.info("Quality control: %s", tables["report"].first().asDict())
    return tables


def _save_scan_with_plots(
    folder: str, name: str, scan: DataFrame, offsets: DataFrame
) -> dict[str, DataFrame]:
    scan_df = save_all(folder, **{name: scan})[name]
    plots = {
        f"{name}_manhattan": compute_manhattan_points(scan_df, offsets),
        f"{name}_qq": compute_qq_points(scan_df),
    }
    return {name: scan_df} | save_all(folder, **plots)


def _build_report(
    imported: GenotypeMatrix, cleaned: GenotypeMatrix, n_variants_kept: int
) -> DataFrame:
    return balance_summary(cleaned.samples).selectExpr(
        f"{imported.n_samples}L AS n_samples",
        f"{cleaned.n_samples}L AS n_samples_kept",
        "fraction_failed AS fraction_unbalanced",
        "fraction_removed",
        f"{imported.n_variants}L AS n_variants",
        f"{n_variants_kept}L AS n_variants_kept",
    )
