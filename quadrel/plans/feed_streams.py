"""Streaming queries over the post feed.

Each query processes the available feed data into a table and returns that table. Reusing the same `folder` processes
only new data; omitting it processes the feed from the beginning.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrel.operators.feed_reports import LINE_COUNTS, line_quality
from quadrel.operators.mentions import posts_with_person
from quadrel.operators.person_model import PersonModel
from quadrel.operators.recognisers import Recogniser
from quadrel.plans.inputs import load_default_recogniser, extract_feed_mentions
from quadrel.sources.feed import parse_feed, parse_posts
from quadrel.sources.tables import read_table, stream_table
from quadrel.storage import create_scratch_folder
from quadrel.streaming.mention_counts import (
    update_deduplicated_counts,
    update_running_counts,
    update_running_reach,
)
from quadrel.streaming.mention_flow import ingest_posts
from quadrel.streaming.runs import append_new_rows
from quadrel.streaming.upserts import merge_by_sum, upsert_new_rows


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "posts")


def post_ingest_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest posts with a processing timestamp. Lines without text are dropped and counted."""
    posts = ingest_posts(
        _lines(spark, data_dir), folder or create_scratch_folder(spark, "posts")
    ).read()
    return posts.selectExpr(
        "line_id",
        "post_id",
        "post_text",
        "array_size(matching_rules) AS n_rules",
        "ingested_at",
    )


def post_quality_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count valid and dropped lines per minute, broken down by drop reason."""
    lines = parse_feed(_lines(spark, data_dir))
    merge = merge_by_sum(["minute_start"], *LINE_COUNTS)
    return upsert_new_rows(
        lines,
        folder or create_scratch_folder(spark, "line-quality"),
        merge,
        line_quality,
    ).read()


def first_person_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the posts that contain a name from `person_names`, with the first match in each."""
    return _store_first_persons(
        _lines(spark, data_dir), load_default_recogniser(spark, data_dir), folder
    )


def first_person_language_model(
    spark: SparkSession,
    data_dir: str,
    model: Recogniser | str,
    folder: str | None = None,
) -> DataFrame:
    """Like `first_person_stream`, but use a trained model that also detects unlisted names. Only `posts` is read.

    `model` is the path to a saved `PersonModel`, or any recogniser, such as one from `build_ner_recogniser`.
    """
    recogniser = (
        PersonModel.load(spark, model).first_person if isinstance(model, str) else model
    )
    # Repartition for parallelism: a batch may be a single file, and inference costs far more per post than a shuffle.
    lines = _lines(spark, data_dir).repartition(spark.sparkContext.defaultParallelism)
    return _store_first_persons(lines, recogniser, folder)


def _store_first_persons(
    lines: DataFrame, recogniser: Recogniser, folder: str | None
) -> DataFrame:
    persons = posts_with_person(parse_posts(lines), recogniser).select(
        "line_id", "post_id", "person", "person_start"
    )
    return append_new_rows(
        persons, folder or create_scratch_folder(lines.sparkSession, "persons")
    ).read()


def mention_counts_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert running mention counts per player and window, including open windows, for a live dashboard."""
    mentions = extract_feed_mentions(_lines(spark, data_dir), data_dir)
    return update_running_counts(
        mentions, folder or create_scratch_folder(spark, "counts")
    ).read()


def mention_counts_deduplicated(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update running mention counts, deduplicating redelivered posts."""
    return update_deduplicated_counts(
        parse_posts(_lines(spark, data_dir)),
        load_default_recogniser(spark, data_dir),
        read_table(spark, data_dir, "roster"),
        folder or create_scratch_folder(spark, "counts"),
    ).read()


def player_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update running mention counts along with approximate distinct author counts."""
    mentions = extract_feed_mentions(_lines(spark, data_dir), data_dir)
    return update_running_reach(
        mentions, folder or create_scratch_folder(spark, "reach")
    )
