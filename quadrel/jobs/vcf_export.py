"""Write a genotype matrix as gzip-compressed VCF files."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY, genome_order
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.ranking import rank
from quadrel.scaling import save, get_shuffle_partition_count, stage
from quadrel.session import temporary_settings
from quadrel.storage import VersionedFolder, glob, move

EXPORTED_FILES = "*.vcf.gz"

# These limits keep each task's sort near 100 MB. A cell takes about 200 bytes as its own row and 20 within a record.
CELLS_PER_TASK = 500_000
CELLS_PER_FILE = 5_000_000

_HEADER = """##fileformat=VCFv4.2
##INFO=<ID=AF,Number=A,Type=Float,Description="Frequency of each alternate allele">
##INFO=<ID=MQ,Number=1,Type=Float,Description="Mapping quality">
##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">
##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Reads per allele">
##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">
##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="Call quality">
#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"""
_FILTERED_CELL = r"'\t./.:.:.:.'"
_REASON = r"""
    CASE WHEN concat_ws('', contig, ref_allele, alt_alleles, rsid, filters) RLIKE '[\t\r\n]' THEN 'separator_in_text'
         WHEN pos NOT BETWEEN 1 AND 999999999999999999 OR startswith(contig, '#')
              OR arrays_overlap(array(contig, ref_allele, alt_alleles), array('', '.')) THEN 'bad_site' END"""


def export_vcf(matrix: GenotypeMatrix, output: str, n_files: int | None = None) -> str:
    """Export the matrix as VCF files under `output` and return their directory. File names sort in genome order.

    Each file has a full header and covers a contiguous genomic range. Samples are sorted by ID, and filtered entries
    are written as missing calls. Variants that cannot be represented in VCF are written with a `reason` to the
    `rejected` table next to that directory.

    `n_files` defaults to the number of shuffle partitions, or more for a large matrix.
    """
    spark = matrix.spark
    samples = rank(matrix.samples.select("sample_id"), ["sample_id"])
    n_cells = matrix.n_variants * samples.count
    n_tasks = max(
        get_shuffle_partition_count(spark), math.ceil(n_cells / CELLS_PER_TASK)
    )
    n_files = n_files or max(
        get_shuffle_partition_count(spark), math.ceil(n_cells / CELLS_PER_FILE)
    )

    variants = matrix.variants.withColumn("reason", F.expr(_REASON))
    cell_sql = """concat_ws(':', nvl(array_join(CAST(gt AS array<string>), '/'), './.'),
        nvl(array_join(CAST(ad AS array<string>), ','), '.'), nvl(string(dp), '.'), nvl(string(gq), '.'))"""
    formatted_cells = matrix.entries_with(samples.rows).selectExpr(
        *VARIANT_KEY, "place", f"{cell_sql} AS text"
    )
    # The collected list is bounded: it has at most one element per sample, like the resulting VCF record.
    sorted_cells = F.expr("sort_array(collect_list(struct(place, text))) AS cells")
    # Repartition first. Partial aggregation before the shuffle would sort entire input splits of millions of entries.
    cells_by_variant = (
        formatted_cells.repartition(n_tasks, *VARIANT_KEY)
        .groupBy(VARIANT_KEY)
        .agg(sorted_cells)
    )
    records = variants.filter("reason IS NULL").join(
        cells_by_variant, VARIANT_KEY, "left"
    )
    # A task buffers all of its output for a wide shuffle. Each entry takes only a few bytes in Parquet, so split the
    # scan into `n_tasks` partitions as well, allowing splits below the default 4 MB minimum.
    scan_conf = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.files.openCostInBytes": "256k",
    }
    with temporary_settings(spark, scan_conf):
        records = stage(
            records.select(*VARIANT_KEY, _format_record(samples.count).alias("record")),
            "vcf-records",
        )

    # Add a null placeholder row that sorts first, so a header is written even if the matrix has no variants.
    lines = records.unionByName(
        spark.range(1).selectExpr("string(NULL) AS record"), allowMissingColumns=True
    )
    sort_keys = [F.isnotnull("pos"), *genome_order()]
    sorted_lines = lines.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    is_first_in_partition = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    text = F.concat_ws(
        "\n",
        F.when(is_first_in_partition, _build_header(samples.rows, samples.count)),
        "record",
    )
    with VersionedFolder(spark, output).publish() as folder:
        sorted_lines.select(text).write.text(f"{folder}/vcf", compression="gzip")
        for path in glob(spark, f"{folder}/vcf", "*.txt.gz"):
            move(spark, path, path.removesuffix(".txt.gz") + ".vcf.gz")
        save(variants.filter("reason IS NOT NULL"), f"{folder}/rejected.parquet")
    return f"{folder}/vcf"


def _build_header(samples: DataFrame, n_samples: int) -> str:
    """Build the VCF header. Its last line lists every sample ID, so it is about as long as one record."""
    (sample_ids,) = samples.selectExpr(
        r"array_join(sort_array(collect_list('\t' || sample_id)), '')"
    ).first()
    if sample_ids.count("\t") != n_samples or "\n" in sample_ids or "\r" in sample_ids:
        raise ValueError(
            "A VCF header cannot hold a sample id with a tab or a line break."
        )
    return _HEADER + sample_ids


def _format_record(n_samples: int) -> Column:
    """Format a variant as a VCF record. Samples absent from `cells` were filtered and are written as missing calls."""
    info_sql = "concat_ws(';', 'AF=' || array_join(CAST(info.af AS array<string>), ',', '.'), 'MQ=' || info.mq)"
    gap_sql = "int(cell.place - nvl(get(cells, i - 1).place, 0) - 1)"
    return F.expr(rf"""concat_ws('',
        concat_ws('\t', contig, pos, nvl(rsid, '.'), ref_allele, alt_alleles, nvl(string(qual), '.'),
            if(size(filters) = 0, 'PASS', nvl(array_join(filters, ';', '.'), '.')), nvl(nullif({info_sql}, ''), '.'),
            'GT:AD:DP:GQ'),
        transform(cells, (cell, i) -> repeat({_FILTERED_CELL}, {gap_sql}) || '\t' || cell.text),
        repeat({_FILTERED_CELL}, int({n_samples} - nvl(array_max(cells.place), 0))))""")
