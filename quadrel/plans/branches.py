"""Queries that route the runs in `task_runs` to odd and even branches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.jobs.branching import draw_and_branch, route_rows
from quadrel.sources.tables import read_table, stream_table
from quadrel.storage import create_scratch_folder
from quadrel.streaming.run_branches import upsert_run_branches


def parity_branch_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a new random number for each run and return the union of the odd and even branch outputs."""
    outputs = draw_and_branch(
        read_table(spark, data_dir, "task_runs"),
        create_scratch_folder(spark, "branches"),
        seed,
    )
    odd_df, even_df = (
        df.withColumn("branch", F.lit(branch)) for branch, df in outputs.items()
    )
    return odd_df.unionByName(even_df)


def route_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged attempt to the odd or even output by the parity of `my_int`, then read the rows back."""
    return route_rows(
        read_table(spark, data_dir, "task_runs"),
        "my_int",
        create_scratch_folder(spark, "branches"),
    )


def route_by_parity_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each run's branch based on its latest number. Reruns with the same `folder` read only new attempts."""
    attempts = stream_table(spark, data_dir, "task_runs")
    return upsert_run_branches(
        attempts, folder or create_scratch_folder(spark, "branches")
    ).read()
