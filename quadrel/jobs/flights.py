"""Load flight records into catalog tables, and compare copy-on-write (`REWRITE`) and merge-on-read (`MARK`) deletes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.scaling import broadcast_if_small, materialize, run_concurrently, save_all
from quadrel.sources.deletable_table import MARK, REWRITE, DeletableTable
from quadrel.sources.flight_csv import (
    FLIGHT_SCHEMA,
    parse_flights,
    select_rejected_flights,
    select_valid_flights,
)
from quadrel.sources.text_lines import read_lines
from quadrel.storage import VersionedFolder

ROUTE = ["origin", "destination"]

# Default delete predicate for the comparison.
ATLANTA_TO_WASHINGTON = "origin = 'ATL' AND destination = 'IAD'"


def compare_delete_modes(
    spark: SparkSession,
    csv_path: str,
    location: str,
    namespace: str,
    rewrite_table: str,
    mark_table: str,
    condition: Column | str = ATLANTA_TO_WASHINGTON,
) -> DataFrame:
    """Load the same CSV files into one table per delete mode, and run the same delete on both.

    Returns each table's row counts per route before and after the delete. The rejected records and both tables' file
    listings before and after are published to `<location>/comparison`.
    """
    records = parse_flights(read_lines(spark, csv_path))
    flights = select_valid_flights(records)
    tables = [
        DeletableTable.create(
            spark, f"{namespace}.{name}", FLIGHT_SCHEMA, location, mode
        )
        for name, mode in ((rewrite_table, REWRITE), (mark_table, MARK))
    ]
    with VersionedFolder(spark, f"{location}/comparison").publish() as folder:

        def capture_snapshot(table: DeletableTable, phase: str) -> DataFrame:
            totals = (
                table.read()
                .groupBy(ROUTE)
                .agg(F.count("*").alias("n"), F.sum("delay").alias("delay"))
            )
            route_stats, _ = run_concurrently(
                spark,
                partial(materialize, totals),
                partial(
                    save_all,
                    folder,
                    **{f"{table.delete_mode}_files_{phase}": table.listing()},
                ),
            )
            return route_stats.selectExpr(
                "*", f"'{table.delete_mode}' AS delete_mode", f"'{phase}' AS moment"
            )

        def load_and_delete(table: DeletableTable) -> DataFrame:
            table.append(flights)
            stats_before = capture_snapshot(table, "before")
            table.delete(condition)
            return stats_before.unionByName(capture_snapshot(table, "after"))

        rewrite_stats, mark_stats, _ = run_concurrently(
            spark,
            *(partial(load_and_delete, table) for table in tables),
            partial(save_all, folder, rejected=select_rejected_flights(records)),
        )
    return (
        rewrite_stats.unionByName(mark_stats)
        .groupBy("delete_mode", *ROUTE)
        .agg(
            F.expr("sum(if(moment = 'before', n, 0)) AS rows_before"),
            F.expr("sum(if(moment = 'after', n, 0)) AS rows_after"),
            F.expr("sum(if(moment = 'after', delay, 0)) AS delay_after"),
        )
    )


def trace_delete_storage(
    table: DeletableTable, condition: Column | str, output: str
) -> DataFrame:
    """Run a delete, then purge all soft-deleted rows, recording the whole table folder initially and after each step.

    The file listings are published under `output` as `loaded`, `deleted` and `purged`. Returns `DeletableTable.storage`
    for each of those phases, labelled in the `moment` column.
    """
    with VersionedFolder(table.spark, output).publish() as folder:

        def capture_snapshot(phase: str) -> DataFrame:
            totals = table.storage().selectExpr(
                f"'{table.delete_mode}' AS delete_mode", f"'{phase}' AS moment", "*"
            )
            save_listing = partial(save_all, folder, **{phase: table.listing()})
            return run_concurrently(
                table.spark, partial(materialize, totals), save_listing
            )[0]

        stats_after_load = capture_snapshot("loaded")
        table.delete(condition)
        stats_after_delete = capture_snapshot("deleted")
        table.purge(min_marked_share=0)
        return stats_after_load.union(stats_after_delete).union(
            capture_snapshot("purged")
        )


def load_valid_files(
    lines: DataFrame, location: str, table_name: str, delete_mode: str = REWRITE
) -> DataFrame:
    """Create or replace a flights table and append each file (by `file_id`) that has no invalid records.

    Per-file validation results, including the first invalid line and its `reason`, are published to `<location>/loads`.
    They are returned with `rows_loaded`, which is counted from the target table.
    """
    spark = lines.sparkSession
    records = parse_flights(lines)
    reason_counts = records.groupBy("file_id", "reason").agg(
        F.count("*").alias("n"), F.min("line_no").alias("line_no")
    )
    # Include header rows so that files with no records still get a validation result.
    headers = lines.filter("line_no = 1").selectExpr("file_id", "0L AS n")
    validation_results = (
        reason_counts.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(if(reason IS NULL, 0, n)) AS n_bad"),
            F.expr("min(if(reason IS NULL, NULL, line_no)) AS first_bad_line"),
            F.expr("min_by(reason, if(reason IS NULL, NULL, line_no)) AS reason"),
            F.expr("count(reason) = 0 AS accepted"),
        )
    )
    with VersionedFolder(spark, f"{location}/loads").publish() as folder:
        saved, table = run_concurrently(
            spark,
            partial(save_all, folder, verdicts=validation_results),
            partial(
                DeletableTable.create,
                spark,
                table_name,
                FLIGHT_SCHEMA,
                location,
                delete_mode,
            ),
        )
        validation_results = saved["verdicts"]
        rejected_files = validation_results.filter("NOT accepted").select("file_id")
        accepted_lines = lines.join(
            broadcast_if_small(rejected_files, rejected_files.count()),
            "file_id",
            "left_anti",
        )
        table.append(select_valid_flights(parse_flights(accepted_lines), "file_id"))
    loaded_counts = (
        table.read().groupBy("file_id").agg(F.count("*").alias("rows_loaded"))
    )
    return validation_results.join(loaded_counts, "file_id", "left").fillna(
        0, ["rows_loaded"]
    )
