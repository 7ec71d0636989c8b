"""Queries that load flight records and run deletes on stored copies of the `flights` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.jobs.flights import (
    ATLANTA_TO_WASHINGTON,
    ROUTE,
    load_valid_files,
    trace_delete_storage,
)
from quadrel.operators.delete_costs import compare_listings, delete_costs
from quadrel.scaling import materialize, run_concurrently, get_shuffle_partition_count
from quadrel.sources.catalog import create_scratch_namespace
from quadrel.sources.deletable_table import DELETE_MODES, MARK, REWRITE, DeletableTable
from quadrel.sources.flight_csv import (
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    infer_column_types,
    parse_flights,
    select_valid_flights,
)
from quadrel.sources.tables import read_table, stream_table
from quadrel.storage import create_scratch_folder
from quadrel.streaming.flight_load import load_arriving_flights

LONG_DELAY = "delay > 300"


def flight_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to identify files that do not match the flights schema."""
    return infer_column_types(read_table(spark, data_dir, "flight_lines"))


def flight_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each input file on an all-or-nothing basis and report which files were rejected."""
    lines = read_table(spark, data_dir, "flight_lines")
    namespace, location = create_scratch_namespace(spark)
    return load_valid_files(lines, location, f"{namespace}.flights").drop("reason")


def flight_stream_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream valid records into a table and return it. Reusing the same `folder` appends only new records."""
    lines = stream_table(spark, data_dir, "flight_lines")
    flights, _ = load_arriving_flights(
        lines, folder or create_scratch_folder(spark, "flights")
    )
    return flights.read()


def _create_flights_table(
    spark: SparkSession, data_dir: str, delete_mode: str, one_file_per_id: bool = True
) -> DeletableTable:
    """Copy `flights` into a new table, with either the original file layout or files sized by scan partition."""
    flights = read_table(spark, data_dir, "flights")
    namespace, location = create_scratch_namespace(spark)
    table = DeletableTable.create(
        spark, f"{namespace}.flights", FLIGHT_SCHEMA, location, delete_mode
    )
    # Range partitioning accounts for file sizes, so a very large file gets its own task.
    partitioned_flights = flights.repartitionByRange(
        get_shuffle_partition_count(spark), "file_id"
    )
    table.append(partitioned_flights if one_file_per_id else flights.drop("file_id"))
    return table


def delete_rewrite(
    spark: SparkSession, data_dir: str, condition: str = ATLANTA_TO_WASHINGTON
) -> DataFrame:
    """Return the flights remaining after a copy-on-write delete, which rewrites only files with matching rows."""
    table = _create_flights_table(spark, data_dir, REWRITE, one_file_per_id=False)
    table.delete(condition)
    return table.read().select(FLIGHT_COLUMNS)


def delete_mark(
    spark: SparkSession, data_dir: str, condition: str = ATLANTA_TO_WASHINGTON
) -> DataFrame:
    """Return the delete marks written by a merge-on-read delete. The delete runs twice to show it is idempotent."""
    table = _create_flights_table(spark, data_dir, MARK)
    table.delete(condition)
    table.delete(condition)
    return table.marked_rows()


def scan_live_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live rows by route after deleting a route, appending valid input records and deleting long delays."""
    table = _create_flights_table(spark, data_dir, MARK, one_file_per_id=False)
    table.delete(ATLANTA_TO_WASHINGTON)
    table.append(
        select_valid_flights(parse_flights(read_table(spark, data_dir, "flight_lines")))
    )
    table.delete(LONG_DELAY)
    return (
        table.read()
        .groupBy(ROUTE)
        .agg(
            F.count("*").alias("n_flights"),
            F.sum("delay").alias("total_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def delete_file_changes(
    spark: SparkSession, data_dir: str, condition: str = ATLANTA_TO_WASHINGTON
) -> DataFrame:
    """Compare how the same delete affects each data file under copy-on-write and merge-on-read."""

    def compute_file_changes(delete_mode: str) -> DataFrame:
        table = _create_flights_table(spark, data_dir, delete_mode)
        stats_before = materialize(table.statistics())
        table.delete(condition)
        return compare_listings(stats_before, table.statistics()).selectExpr(
            f"'{delete_mode}' AS delete_mode",
            "file_id",
            "file_change",
            "rows_before",
            "rows_before - rows_after + marks_after - marks_before AS rows_deleted",
            "rows_after AS rows_stored_after",
            "bytes_before",
            "bytes_after",
        )

    rewrite_df, mark_df = run_concurrently(
        spark, *(partial(compute_file_changes, mode) for mode in DELETE_MODES)
    )
    return rewrite_df.unionByName(mark_df)


def purge_marked_rows(
    spark: SparkSession, data_dir: str, min_marked_share: float = 0.01
) -> DataFrame:
    """Run two deletes, then report per-file row and delete mark counts before and after a purge.

    Only files whose fraction of marked rows reaches `min_marked_share` are purged.
    """
    table = _create_flights_table(spark, data_dir, MARK)
    table.delete(ATLANTA_TO_WASHINGTON)
    table.delete(LONG_DELAY)
    stats_before = materialize(table.statistics())
    table.purge(min_marked_share)
    return compare_listings(stats_before, table.statistics()).selectExpr(
        "file_id",
        "rows_before",
        "marks_before",
        "file_change != 'untouched' AS purged",
        "rows_after AS rows_stored_after",
        "marks_after",
    )


def table_location_listing(
    spark: SparkSession, data_dir: str, condition: str = ATLANTA_TO_WASHINGTON
) -> DataFrame:
    """List the contents of the table location after a load, a delete and a purge, for each delete mode."""

    def trace_storage(delete_mode: str) -> DataFrame:
        table = _create_flights_table(
            spark, data_dir, delete_mode, one_file_per_id=False
        )
        return trace_delete_storage(
            table, condition, create_scratch_folder(spark, "listings")
        )

    rewrite_df, mark_df = run_concurrently(
        spark, *(partial(trace_storage, mode) for mode in DELETE_MODES)
    )
    return rewrite_df.union(mark_df)


def delete_cost_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the copy-on-write and merge-on-read cost of deleting each route, to help choose a delete mode."""
    return delete_costs(read_table(spark, data_dir, "flights"), ROUTE)
