"""Import batches of VCF and phenotype files into tables. Each run replaces the job's previous output."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.operators.keyed import KeyedRows, deduplicate_by_key
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.matrix_merge import merge_matrices, merge_report
from quadrel.scaling import save_all
from quadrel.sources.block_gzip import SPLIT_BYTES
from quadrel.sources.catalog import force_bucketed_scan
from quadrel.sources.delimited import read_phenotypes
from quadrel.sources.matrix_store import publish_matrix
from quadrel.sources.text_lines import read_lines
from quadrel.sources.vcf import VCF_FILE_GLOB, VcfDelivery, explode_alt_alleles
from quadrel.storage import VersionedFolder


def import_vcf(
    spark: SparkSession, vcf_path: str, output: str, split_bytes: int = SPLIT_BYTES
) -> GenotypeMatrix:
    """Import VCF files as one matrix, saving invalid records alongside it as `rejected`.

    Where files overlap, later paths take precedence.
    """
    batch = VcfDelivery(read_lines(spark, vcf_path, VCF_FILE_GLOB, split_bytes))
    return publish_matrix(batch.matrix(), output, rejected=batch.rejected())


def import_vcf_sites(spark: SparkSession, vcf_path: str, output: str) -> DataFrame:
    """Import the site fields of VCF files into the `alleles` table, with one row per alternate allele."""
    alleles = explode_alt_alleles(
        VcfDelivery(read_lines(spark, vcf_path, VCF_FILE_GLOB)).variants()
    )
    with VersionedFolder(spark, output).publish() as folder:
        return save_all(folder, alleles=alleles)["alleles"]


def import_vcf_info(spark: SparkSession, vcf_path: str, output: str) -> DataFrame:
    """Import all VCF INFO values into the `info` table, using the types declared in each file's header."""
    info_values = VcfDelivery(read_lines(spark, vcf_path, VCF_FILE_GLOB)).info_values()
    with VersionedFolder(spark, output).publish() as folder:
        return save_all(folder, info=info_values)["info"]


def validate_vcf(lines: DataFrame, output: str) -> DataFrame:
    """Report line counts for a whole VCF batch, and save its invalid records to the `quarantine` table."""
    batch = VcfDelivery(lines)
    with VersionedFolder(lines.sparkSession, output).publish() as folder:
        return save_all(
            folder, report=batch.line_counts(), quarantine=batch.rejected()
        )["report"]


def merge_vcf(existing: GenotypeMatrix, lines: DataFrame, output: str) -> DataFrame:
    """Merge a VCF batch into `existing`, publish the result and report the changes.

    `output` may be the path that `existing` was read from.
    """
    batch = VcfDelivery(lines)
    incoming = batch.matrix(by_variant=True)
    # Spark skips shuffling `existing` if its bucketing matches. A bucketed scan then preserves one file per bucket.
    with force_bucketed_scan(existing.spark):
        merged = publish_matrix(
            merge_matrices(existing, incoming), output, rejected=batch.rejected()
        )
    return merge_report(existing, incoming.variants, merged)


def import_phenotypes(
    spark: SparkSession,
    tsv_path: str,
    output: str,
    multiline: bool = False,
    key: str = "sample_id",
) -> KeyedRows:
    """Import a phenotype TSV into the `phenotypes` table, deduplicated by `key`. Invalid rows go to `rejected`."""
    valid_df, rejected_df = deduplicate_by_key(
        read_phenotypes(spark, tsv_path, key, multiline), "sample_id"
    )
    with VersionedFolder(spark, output).publish() as folder:
        return KeyedRows(
            *save_all(folder, phenotypes=valid_df, rejected=rejected_df).values()
        )
