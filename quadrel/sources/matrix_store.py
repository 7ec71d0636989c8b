"""Read and write genotype matrices, stored as `variants`, `cohort` and `genotypes` tables in one folder.

In a *published* matrix, variants and entries are bucketed and sorted identically by variant key. Shuffling once on write
avoids a shuffle in all later joins and aggregations on that key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.scaling import run_concurrently, save_all, get_shuffle_partition_count
from quadrel.sources.catalog import read_bucketed, write_bucketed
from quadrel.sources.tables import read_table
from quadrel.storage import VersionedFolder

MATRIX_TABLES = ("variants", "cohort", "genotypes")


def read_matrix(spark: SparkSession, data_dir: str) -> GenotypeMatrix:
    """Read the matrix in `data_dir` using the standard table schemas."""
    return GenotypeMatrix(
        *(read_table(spark, data_dir, name) for name in MATRIX_TABLES)
    )


def write_matrix(
    matrix: GenotypeMatrix, folder: str, **extra_tables: DataFrame
) -> None:
    """Write a matrix and any extra tables to a new data folder, without bucketing."""
    save_all(
        folder,
        variants=matrix.variants,
        cohort=matrix.samples,
        genotypes=matrix.entries,
        **extra_tables,
    )


def publish_matrix(
    matrix: GenotypeMatrix,
    root: str,
    n_buckets: int | None = None,
    **extra_tables: DataFrame,
) -> GenotypeMatrix:
    """Atomically replace all tables of the matrix under `root` and return the stored copy.

    `n_buckets` defaults to the session's shuffle partition count.
    """
    spark = matrix.spark
    n_buckets = n_buckets or get_shuffle_partition_count(spark)
    layout_df = spark.range(1, numPartitions=1).selectExpr(f"{n_buckets} AS n_buckets")
    with VersionedFolder(spark, root).publish() as folder:

        def save_bucketed(name: str, df: DataFrame) -> DataFrame:
            write_bucketed(df, f"{folder}/{name}.parquet", VARIANT_KEY, n_buckets)
            return read_bucketed(
                spark,
                f"{folder}/{name}.parquet",
                VARIANT_KEY,
                n_buckets,
                df.schema.toDDL(),
            )

        entries_df, variants_df, unbucketed_tables = run_concurrently(
            spark,
            partial(save_bucketed, "genotypes", matrix.entries),
            partial(save_bucketed, "variants", matrix.variants),
            partial(
                save_all,
                folder,
                cohort=matrix.samples,
                layout=layout_df,
                **extra_tables,
            ),
        )
    return GenotypeMatrix(variants_df, unbucketed_tables["cohort"], entries_df)


def read_published_matrix(spark: SparkSession, root: str) -> GenotypeMatrix:
    """Read the current version of the matrix under `root`, with all stored columns."""
    folder = VersionedFolder(spark, root).current()
    (n_buckets,) = spark.read.parquet(f"{folder}/layout.parquet").first()
    variants_df, entries_df = (
        read_bucketed(spark, f"{folder}/{name}.parquet", VARIANT_KEY, n_buckets)
        for name in ("variants", "genotypes")
    )
    return GenotypeMatrix(
        variants_df, spark.read.parquet(f"{folder}/cohort.parquet"), entries_df
    )
