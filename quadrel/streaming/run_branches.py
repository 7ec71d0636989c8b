"""Assign each run to the parity branch of its latest published number, based on a stream of attempts."""

from pyspark.sql import DataFrame

from quadrel.functions.parity import parity_branch
from quadrel.streaming.upserts import UpsertTable, merge_by_max_version, upsert_new_rows


def upsert_run_branches(attempts: DataFrame, folder: str) -> UpsertTable:
    """Upsert runs by `run_id`, keeping the attempt with the latest `started_at` regardless of arrival order.

    Each run has a single row with a `branch` column, so a parity change immediately removes it from its old branch.
    """
    published = attempts.filter("my_int IS NOT NULL").withColumn(
        "branch", parity_branch("my_int")
    )
    keep_latest = merge_by_max_version(["run_id"], "started_at")
    return upsert_new_rows(published, folder, merge=keep_latest, prepare=keep_latest)
