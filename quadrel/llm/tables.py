"""Readers for the corpus tables in a data directory. Each table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.scaling import rebalance_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, rebalancing it if there are fewer files than cores.

    A file may contain a single row group, which Spark cannot split across tasks.
    """
    docs = read_table(spark, data_dir, "documents")
    return (
        rebalance_scan(docs)
        if len(docs.inputFiles()) < spark.sparkContext.defaultParallelism
        else docs
    )
