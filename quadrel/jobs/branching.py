"""Route rows to an odd or an even output. Both are replaced atomically, so a row is always in exactly one."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.parity import (
    EVEN,
    ODD,
    deterministic_randint,
    is_odd,
    parity_branch,
)
from quadrel.scaling import save_all
from quadrel.storage import VersionedFolder, is_folder

BranchHandler = Callable[[DataFrame], DataFrame]


def route_rows(df: DataFrame, number_col: str, output: str) -> DataFrame:
    """Write rows in a single pass, partitioned by the parity of `number_col`, and read both partitions back."""
    spark = df.sparkSession
    routed_df = df.withColumns(
        {"is_odd": is_odd(number_col), "branch": parity_branch(number_col)}
    )
    with VersionedFolder(spark, output).publish() as folder:
        routed_df.write.partitionBy("branch").parquet(folder)
        for branch in (ODD, EVEN):
            # Write an empty partition for a branch with no rows, so that readers can still infer the schema.
            if not is_folder(spark, f"{folder}/branch={branch}"):
                routed_df.drop("branch").limit(0).write.parquet(
                    f"{folder}/branch={branch}"
                )
    return spark.read.schema(routed_df.schema).parquet(folder)


def read_branch(spark: SparkSession, output: str, branch: str) -> DataFrame:
    """Read one branch partition written by `route_rows`."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, output).current()}/branch={branch}"
    )


def draw_and_branch(
    runs: DataFrame,
    output: str,
    seed: int = 0,
    follow_ups: Mapping[str, BranchHandler] | None = None,
) -> dict[str, DataFrame]:
    """Assign each `run_id` a pseudorandom integer from 1 to 100 and route it to the handler for its parity.

    The integers are first saved as the `drawn` table. Each handler in `follow_ups` reads its runs from there, and its
    result is saved and returned as the `odd` or `even` table. A branch without a handler passes its runs through.
    """
    draws_df = (
        runs.select("run_id")
        .distinct()
        .withColumn("drawn_int", deterministic_randint("run_id", seed))
    )
    with VersionedFolder(runs.sparkSession, output).publish() as folder:
        saved_df = save_all(
            folder, drawn=draws_df.withColumn("is_odd", is_odd("drawn_int"))
        )["drawn"]
        branches = {ODD: saved_df.filter("is_odd"), EVEN: saved_df.filter("NOT is_odd")}
        results = {
            branch: handler(branches[branch])
            for branch, handler in (follow_ups or {}).items()
        }
        return save_all(folder, **(branches | results))
