"""Read and parse a JSON Lines feed of short posts: `{"data": {...}, "matching_rules": [...]}`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.text import matches
from quadrel.scaling import with_column_evaluated_once
from quadrel.sources.tables import SCHEMAS, stream_reader
from quadrel.storage import generate_unique_name

HAS_TEXT = "post_text IS NOT NULL"

_END_SENTINEL = "end_of_feed_line"
_LINE_SCHEMA = f"""struct<
    data: struct<id: string, text: string, author_id: string, created_at: string>,
    matching_rules: array<string>,
    {_END_SENTINEL}: string>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)


def stream_feed(
    spark: SparkSession, folder: str, recorded: bool = False, bounded: bool = True
) -> DataFrame:
    """Stream new files under `folder` as `line_id`, `received_at` and `raw_line`.

    By default, files hold raw feed lines: `received_at` is the file modification time and `line_id` is a hash of the
    path and line content. In a `recorded` feed, used for replays, each line is a JSON object with all three fields.

    A `bounded` stream splits a large backlog into micro-batches by file modification time, regardless of event time.
    """
    reader = stream_reader(spark, bounded).option("recursiveFileLookup", True)
    if recorded:
        return reader.schema(SCHEMAS["posts"]).json(folder)
    return reader.text(folder).selectExpr(
        "xxhash64(_metadata.file_path, value) AS line_id",
        "_metadata.file_modification_time AS received_at",
        "value AS raw_line",
    )


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add `is_object`, `post_id`, `post_text`, `author_id`, `created_at` and `matching_rules` (as JSON strings).

    The parsed fields are null unless `raw_line` is exactly one JSON object. Spark's parser accepts trailing text and
    partially parses truncated lines, so each line is wrapped in an array with a trailing sentinel to confirm that it
    parsed completely. The sentinel holds a random token, so the input cannot spoof it.
    """
    token = generate_unique_name()
    wrapped_json = F.expr(
        f"""concat('[', raw_line, ',{{"{_END_SENTINEL}":"{token}"}}]')"""
    )
    is_complete = f"size(parsed) = 2 AND get(parsed, 1).{_END_SENTINEL} = '{token}'"
    created_at = F.col("line.data.created_at")
    return (
        with_column_evaluated_once(
            lines_df,
            "parsed",
            F.from_json(wrapped_json, f"array<{_LINE_SCHEMA}>", _STRICT_JSON_OPTIONS),
        )
        .selectExpr("*", f"if({is_complete}, get(parsed, 0), NULL) AS line")
        .select(
            *lines_df.columns,
            F.expr("line IS NOT NULL AS is_object"),
            F.expr("line.data.id AS post_id"),
            F.expr("line.data.text AS post_text"),
            F.expr("line.data.author_id AS author_id"),
            F.when(
                matches(created_at, _UTC_TIMESTAMP_PATTERN),
                created_at.try_cast("timestamp"),
            ).alias("created_at"),
            "line.matching_rules",
        )
    )


def parse_posts(lines_df: DataFrame) -> DataFrame:
    """Parse feed lines and keep only posts: records with non-null (possibly empty) text."""
    return parse_feed(lines_df).filter(HAS_TEXT).drop("raw_line", "is_object")
