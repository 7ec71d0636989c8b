"""Alternative mention aggregations. Each function incrementally updates its table in `folder` from a stream."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.operators.mentions import (
    WINDOW_KEY,
    Windows,
    count_mentions,
    resolve_players,
    with_first_person,
)
from quadrel.operators.recognisers import Recogniser
from quadrel.scaling import save
from quadrel.storage import VersionedFolder
from quadrel.streaming.runs import (
    LARGE_STATE_SETTINGS,
    StoredTable,
    append_new_rows,
    catch_up,
    get_small_state_settings,
    with_settings,
)
from quadrel.streaming.upserts import (
    BatchFolders,
    UpsertTable,
    merge_by_sum,
    upsert_new_rows,
)

_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, name_canonical string, mentions bigint"


def update_running_counts(
    mentions: DataFrame, folder: str, windows: Windows = Windows()
) -> UpsertTable:
    """Accumulate counts by arrival time across batches. Open windows are included and no rows are dropped as late."""
    merge = merge_by_sum(WINDOW_KEY, "mentions")
    return upsert_new_rows(
        mentions,
        folder,
        merge,
        lambda batch: count_mentions(batch, "received_at", windows),
    )


def update_running_reach(
    mentions: DataFrame, folder: str, windows: Windows = Windows()
) -> DataFrame:
    """Accumulate counts like `update_running_counts`, adding an approximate distinct count of `authors`.

    The estimate uses HyperLogLog sketches of at most 8 kB, with a relative error of 1.2%.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.expr(
        "hll_sketch_agg(if(author_id IS NULL, NULL, xxhash64(author_id)), 13) AS authors"
    )
    merge = merge_by_sum(
        WINDOW_KEY, "mentions", also=[F.hll_union_agg("authors").alias("authors")]
    )
    table = upsert_new_rows(
        mentions,
        folder,
        merge,
        lambda batch: count_mentions(batch, "received_at", windows, sketch),
    )
    return table.read().withColumn("authors", F.hll_sketch_estimate("authors"))


def count_by_event_time(
    mentions: DataFrame, folder: str, windows: Windows = Windows()
) -> StoredTable:
    """Count mentions by `created_at` and append each window's counts once, when it closes.

    Windows close at the end of each call, so each call processes one delivery. A late mention is counted only in
    windows that were still open when its delivery began. The stream must not be read with a batch size limit.
    """
    events = mentions.filter("created_at IS NOT NULL").select(
        "created_at", "person", "name_canonical"
    )
    counts = count_mentions(
        events.withWatermark("created_at", windows.grace), "created_at", windows
    )
    spark = mentions.sparkSession
    return replace(
        append_new_rows(with_settings(counts, get_small_state_settings(spark)), folder),
        spark=spark,
    )


def update_deduplicated_counts(
    posts: DataFrame,
    recogniser: Recogniser,
    roster: DataFrame,
    folder: str,
    windows: Windows = Windows(),
) -> UpsertTable:
    """Update running counts using only the earliest line per `post_id`, however late a duplicate arrives.

    `dropDuplicates` would keep an arbitrary line within a micro-batch and send all duplicates of a post to one task.
    An aggregation keeps the earliest line and combines duplicates before the shuffle. Its state holds one row per post
    ever seen. Each batch persists the lines it counts, so they can be retracted if an earlier line arrives later.
    """
    earliest_lines = (
        with_first_person(posts, recogniser)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            F.expr(
                "struct(post_id, if(post_id IS NULL, line_id, NULL) AS line_without_id) AS post"
            )
        )
        .agg(
            F.expr("min(struct(received_at, line_id, batch_time, person)) AS line"),
            F.expr("min(batch_time) AS first_seen"),
            F.expr("max(batch_time) AS last_seen"),
        )
        .filter("line.batch_time = last_seen")
        .selectExpr("post", "line", "first_seen < last_seen AS replaces")
    )
    spark = posts.sparkSession
    batch_history = VersionedFolder(posts.sparkSession, f"{folder}/counted")

    def compute_deltas(signed_lines: DataFrame) -> DataFrame:
        mentions = resolve_players(signed_lines.select("line.*", "sign"), roster)
        counts = count_mentions(
            mentions, "received_at", windows, F.sum("sign").alias("change")
        )
        return counts.selectExpr(*WINDOW_KEY, "change AS mentions")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with batch_history.publish(batch_id) as path:
            lines = save(batch, path)
        changes = lines.selectExpr("line", "1 AS sign")
        replacements = lines.filter("replaces")
        if not replacements.isEmpty():
            prior_lines = spark.read.parquet(
                *(
                    path
                    for version, path in batch_history.versions().items()
                    if version < batch_id
                )
            )
            retractions = (
                prior_lines.join(replacements, "post", "left_semi")
                .groupBy("post")
                .agg(F.min("line").alias("line"))
            )
            changes = changes.union(retractions.selectExpr("line", "-1"))
        table.upsert(compute_deltas(changes), batch_id)

    def merge_counts(df: DataFrame) -> DataFrame:
        return merge_by_sum(WINDOW_KEY, "mentions")(df).filter("mentions != 0")

    table = UpsertTable(BatchFolders(spark, folder), _COUNTS_SCHEMA, merge_counts)
    writer = (
        with_settings(earliest_lines, LARGE_STATE_SETTINGS)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    catch_up(writer.option("checkpointLocation", f"{folder}/checkpoint"))
    return table
