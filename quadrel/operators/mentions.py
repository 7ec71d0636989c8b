"""Extract player mentions from posts and count them per sliding window. Supports batch and streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.operators.recognisers import Recogniser, with_recognised
from quadrel.scaling import broadcast_measured

WINDOW_KEY = ["window_start", "window_end", "name_canonical"]


@dataclass(frozen=True)
class Windows:
    """Settings for epoch-aligned sliding windows. `grace` is the watermark delay before a window closes."""

    length: str = "5 minutes"
    slide: str = "2 minutes"
    grace: str = "10 minutes"


def with_first_person(posts: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Add a `person` column, which is null if no person is recognised in the post."""
    annotated = with_recognised(posts, "person", F.col("post_text"), recogniser)
    return annotated.withColumn("person", F.expr("nullif(person, '')"))


def posts_with_person(posts: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Return the posts that mention a person, with `person` and its 1-based character offset, `person_start`."""
    matched_posts = with_first_person(posts, recogniser).filter("person IS NOT NULL")
    return matched_posts.withColumn("person_start", F.expr("instr(post_text, person)"))


def resolve_players(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Join posts to roster aliases on `person`, returning one *mention* with `name_canonical` per match."""
    aliases = roster.selectExpr("name_alias AS person", "name_canonical")
    return posts.join(broadcast_measured(aliases), "person")


def count_mentions(
    mentions: DataFrame,
    time_column: str,
    windows: Windows = Windows(),
    *extra_aggregates: Column
) -> DataFrame:
    """Count mentions per player and sliding window over `time_column`, along with any extra aggregates."""
    window = F.window(time_column, windows.length, windows.slide)
    counts = mentions.groupBy(window, "name_canonical").agg(
        F.count("person").alias("mentions"), *extra_aggregates
    )
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
