"""Incrementally ingest VCF files into a genotype matrix."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrel.functions.calls import dosage
from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.scaling import broadcast_measured, materialize
from quadrel.sources.matrix_store import MATRIX_TABLES, write_matrix
from quadrel.sources.tables import SCHEMAS, stream_reader
from quadrel.sources.text_lines import read_lines_by_split, add_line_numbers
from quadrel.sources.vcf import LINE_KEY, VCF_FILE_GLOB, VcfDelivery
from quadrel.streaming.runs import catch_up
from quadrel.streaming.upserts import COMPACTION_INTERVAL, BatchFolders

_SCHEMAS = {
    "variants": f"{SCHEMAS['variants']}, file_id string, line_no bigint",
    "cohort": SCHEMAS["cohort"],
    "genotypes": f"{SCHEMAS['genotypes']}, ad_text string",
    "rejected": "file_id string, line_no bigint, reason string, raw_line string",
}


class IncrementalMatrix:
    """A genotype matrix stored in `matrix_dir` that accepts VCF deliveries in any order.

    Each micro-batch of files is stored as a separate matrix, so a delivery never rewrites earlier ones. Each variant
    tracks its source file and line number. Reads deduplicate to the latest record per variant, as a batch import does.
    """

    def __init__(
        self,
        spark: SparkSession,
        matrix_dir: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._checkpoint = f"{matrix_dir}/checkpoint"
        self.folders = BatchFolders(spark, matrix_dir, compact_every)

    def ingest(self, vcf_dir: str) -> None:
        """Import the files under `vcf_dir` that have not been imported yet."""
        lines = read_lines_by_split(
            partial(stream_reader, self._spark), vcf_dir, VCF_FILE_GLOB
        )
        catch_up(
            lines.writeStream.foreachBatch(self._add_delivery).option(
                "checkpointLocation", self._checkpoint
            )
        )

    def read(self) -> GenotypeMatrix:
        live_paths = self.folders.live()
        if len(live_paths) <= 1:
            return GenotypeMatrix(
                *(self._table(name, live_paths) for name in MATRIX_TABLES)
            )

        variants_df, genotypes_df = (
            self._table_with_part(name, live_paths)
            for name in ("variants", "genotypes")
        )
        # Window partitions stay small: a variant has at most one row per part, and compaction limits the part count.
        row_num = F.row_number().over(
            Window.partitionBy(VARIANT_KEY).orderBy(*map(F.desc, [*LINE_KEY, "part"]))
        )
        join_keys = [*VARIANT_KEY, "part"]
        stale_df = materialize(
            variants_df.withColumn("age", row_num).filter("age > 1").select(join_keys)
        )
        stale_df = broadcast_measured(stale_df)
        return GenotypeMatrix(
            variants_df.join(stale_df, join_keys, "left_anti").drop("part"),
            self._table("cohort", live_paths).distinct(),
            genotypes_df.join(stale_df, join_keys, "left_anti").drop("part"),
        )

    def variant_summary(self) -> DataFrame:
        """Return each variant's current source `file_id`, called and missing genotype counts, and total dosage."""
        aggs = {
            "n_called": F.count("gt"),
            "n_missing": F.count_if(F.isnull("gt")),
            "total_dosage": F.sum(dosage()),
        }
        return (
            self.read()
            .summarise_variants(aggs)
            .fillna(0, list(aggs))
            .select(*VARIANT_KEY, "file_id", *aggs)
        )

    def rejected(self) -> DataFrame:
        """Return the invalid records from all deliveries ingested so far."""
        return self._table("rejected", self.folders.live())

    def _add_delivery(self, lines: DataFrame, batch_id: int) -> None:
        delivery = VcfDelivery(add_line_numbers(lines))
        self.folders.add(
            batch_id,
            lambda folder: write_matrix(
                delivery.matrix(), folder, rejected=delivery.rejected()
            ),
            lambda folder: write_matrix(self.read(), folder, rejected=self.rejected()),
        )

    def _table(self, name: str, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(
            *(f"{folder}/{name}.parquet" for folder in folders)
        )

    def _table_with_part(self, name: str, folders: list[str]) -> DataFrame:
        part_dfs = (
            self._table(name, [folder]).withColumn("part", F.lit(part))
            for part, folder in enumerate(folders)
        )
        return reduce(DataFrame.unionByName, part_dfs)
