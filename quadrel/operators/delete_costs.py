"""Actual and estimated delete costs, measured in files and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.scaling import materialize

_FILE_METRICS = {
    "files": "data_files",
    "rows": "n_rows",
    "marks": "n_marks",
    "bytes": "n_bytes",
}


def delete_costs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's delete cost as delete marks added (merge-on-read) and rows copied (copy-on-write)."""
    group_counts = materialize(
        df.groupBy(*group_cols, "file_id").agg(F.count("*").alias("n"))
    )
    file_totals = group_counts.groupBy("file_id").agg(F.sum("n").alias("file_rows"))
    return (
        group_counts.join(file_totals, "file_id")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS n_marks"),
            F.expr("count(*) AS n_files"),
            F.expr("sum(file_rows - n) AS rows_copied"),
        )
        .selectExpr("*", "rows_copied / n_marks AS copies_per_mark")
    )


def compare_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of `DeletableTable.statistics` by `file_id`.

    Returns `files`, `rows`, `marks` and `bytes` with `_before` and `_after` suffixes, plus `file_change`: `added`,
    `removed`, `replaced`, `marked` or `untouched`.
    """
    old, new = (
        listing.selectExpr(
            "file_id",
            *(f"{column} AS {name}_{suffix}" for name, column in _FILE_METRICS.items()),
        )
        for listing, suffix in ((before, "before"), (after, "after"))
    )
    change_type = F.expr("""
        CASE WHEN files_before IS NULL THEN 'added'
             WHEN files_after IS NULL THEN 'removed'
             WHEN files_before != files_after THEN 'replaced'
             WHEN marks_after > marks_before THEN 'marked'
             ELSE 'untouched' END""")
    return (
        old.join(new, "file_id", "full")
        .withColumn("file_change", change_type)
        .fillna(0)
    )
