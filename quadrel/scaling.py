"""Helpers for size-checked broadcasts and collects, checkpointing, repartitioning and concurrent actions."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quadrel.storage import get_checkpoint_folder, create_scratch_folder

BROADCAST_BYTES = 128 << 20
BYTES_PER_COLUMN = 24
CONCURRENT_JOBS = 8

# The Parquet writer checks sizes from the first row, because one line of a wide VCF file can take megabytes.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}


def fits_broadcast(n_rows: int, row_bytes: int) -> bool:
    return n_rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    frame: DataFrame, n_rows: int, row_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `n_rows` rows fit the threshold. Otherwise the join shuffles and AQE handles skew."""
    return (
        F.broadcast(frame)
        if fits_broadcast(n_rows, row_bytes or BYTES_PER_COLUMN * len(frame.columns))
        else frame
    )


class DataFrameSize(NamedTuple):
    """A DataFrame's row count and the estimated size in bytes of each string, binary or nested column."""

    n_rows: int
    column_bytes: dict[str, int]

    def allows_broadcast(self, frame: DataFrame) -> bool:
        """Return whether `n_rows` rows of `frame` fit the broadcast threshold.

        Returns False if `frame` has a variable-width column that was not measured.
        """
        variable_bytes = sum(
            self.column_bytes.get(field.name, math.inf)
            for field in _get_variable_width_fields(frame)
        )
        return (
            self.n_rows * BYTES_PER_COLUMN * len(frame.columns) + variable_bytes
            <= BROADCAST_BYTES
        )


def measure_size(
    frame: DataFrame, *also: Column
) -> tuple[DataFrameSize, *tuple[Any, ...]]:
    """Return the `DataFrameSize` of `frame` followed by the values of the `also` aggregates, computed in one pass."""
    size_aggs = {
        field.name: F.zeroifnull(F.sum(_estimate_field_bytes(field)))
        for field in _get_variable_width_fields(frame)
    }
    n_rows, *values = frame.agg(F.count("*"), *size_aggs.values(), *also).first()
    return (
        DataFrameSize(n_rows, dict(zip(size_aggs, values))),
        *values[len(size_aggs) :],
    )


def _get_variable_width_fields(frame: DataFrame) -> list[StructField]:
    variable_width_types = StringType | BinaryType | ArrayType | MapType | StructType
    return [
        field
        for field in frame.schema
        if isinstance(field.dataType, variable_width_types)
    ]


def _estimate_field_bytes(field: StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(column)
    # A nested value's in-memory size is at most four times its JSON size (eight bytes for every two).
    return 4 * F.octet_length(F.to_json(column))


def broadcast_measured(frame: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but measure the size in one pass. Use for variable-width rows such as variant keys."""
    (size,) = measure_size(frame)
    return F.broadcast(frame) if size.allows_broadcast(frame) else frame


def broadcast_subset_if_small(
    frame: DataFrame, source_size: DataFrameSize
) -> DataFrame:
    """`broadcast_measured` for some rows and columns of a measured frame. It needs no pass if that size settles it."""
    return (
        F.broadcast(frame)
        if source_size.allows_broadcast(frame)
        else broadcast_measured(frame)
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, at least one per core, for shuffles that must not be coalesced."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise `ValueError` rather than truncate if it exceeds `limit` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to a reliable checkpoint, which survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def save(frame: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write DataFrames concurrently to `<folder>/<name>.parquet` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(save, frame, f"{folder}/{name}.parquet")
        for name, frame in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so later scans can prune columns and split partitions by row group."""
    return save(
        frame,
        f"{create_scratch_folder(frame.sparkSession, purpose)}/rows",
        **SMALL_ROW_GROUPS,
    )


def rebalance_scan(scan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition a compute-heavy scan evenly across cores, unless it already has enough partitions to balance load.

    Pass `by` if a downstream step needs the rows partitioned by those columns. The scan is then always repartitioned
    by them, so a single shuffle both balances the load and provides that partitioning.
    """
    if by:
        return scan.repartition(get_shuffle_partition_count(scan.sparkSession), *by)
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(n_cores) if scan.rdd.getNumPartitions() < 2 * n_cores else scan
    )


def with_column_evaluated_once(
    frame: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row. Catalyst would otherwise inline it into each filter that uses it."""
    return frame.withColumn(name, F.explode(F.array(expensive_expr)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
