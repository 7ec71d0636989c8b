"""Validation and merging of the raw VCF delivery in `vcf_lines`, and VCF export of the stored matrix."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.jobs.imports import merge_vcf, validate_vcf
from quadrel.jobs.vcf_export import EXPORTED_FILES, export_vcf
from quadrel.operators.matrix_merge import sample_concordance
from quadrel.sources.matrix_store import read_matrix
from quadrel.sources.tables import read_table
from quadrel.sources.vcf import VcfDelivery
from quadrel.storage import create_scratch_folder


def vcf_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's line counts by validation status without importing it. Invalid records are quarantined."""
    return validate_vcf(
        read_table(spark, data_dir, "vcf_lines"),
        create_scratch_folder(spark, "validation"),
    )


def delivery_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample concordance between delivered and stored calls, to detect sample swaps before a merge."""
    delivered_matrix = VcfDelivery(read_table(spark, data_dir, "vcf_lines")).matrix()
    return sample_concordance(read_matrix(spark, data_dir), delivered_matrix)


def matrix_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery with the stored matrix, write the result, and report which variants and calls changed."""
    lines = read_table(spark, data_dir, "vcf_lines")
    return merge_vcf(
        read_matrix(spark, data_dir), lines, create_scratch_folder(spark, "merged")
    )


def vcf_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored matrix as compressed VCF files, and read their records back."""
    export_dir = export_vcf(
        read_matrix(spark, data_dir), output or create_scratch_folder(spark, "export")
    )
    records = spark.read.text(export_dir, pathGlobFilter=EXPORTED_FILES).filter(
        "NOT startswith(value, '#')"
    )
    return records.selectExpr(r"split(value, '\t', 10) AS fields").selectExpr(
        "fields[0] AS contig",
        "bigint(fields[1]) AS pos",
        "fields[3] AS ref_allele",
        "fields[4] AS alt_alleles",
        "fields[2] AS id_text",
        "fields[6] AS filter_text",
        "nvl(get(fields, 9), '') AS cells",
    )
