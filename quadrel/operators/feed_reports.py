"""Reports on feed quality and the output of the mention pipeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.operators.mentions import Windows, posts_with_person, with_first_person
from quadrel.operators.recognisers import (
    Recogniser,
    build_name_list_recogniser,
    with_recognised,
)
from quadrel.scaling import broadcast_measured

LINE_COUNTS = {
    "n_lines": "count(*)",
    "n_empty": "count_if(raw_line = '')",
    "n_malformed": "count_if(raw_line != '' AND NOT is_object)",
    "n_no_text": "count_if(is_object AND post_text IS NULL)",
    "n_passed": "count(post_text)",
}


def line_quality(parsed_lines: DataFrame) -> DataFrame:
    """Count lines per arrival minute, broken down into those with post text and each rejection reason."""
    return (
        parsed_lines.groupBy(F.window("received_at", "1 minute"))
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in LINE_COUNTS.items()
            )
        )
        .selectExpr("window.start AS minute_start", *LINE_COUNTS)
    )


def arrival_delays(posts: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Report post counts, arrivals past the grace period and approximate delay quantiles per arrival hour.

    Delays are in microseconds.
    """
    delay = "unix_micros(received_at) - unix_micros(created_at)"
    return (
        posts.filter("created_at IS NOT NULL")
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"count_if(received_at > created_at + INTERVAL {windows.grace}) AS n_over_grace"
            ),
            F.expr(
                f"percentile_approx({delay}, array(0.5, 0.9, 0.99), 10000) AS delays"
            ),
        )
        .selectExpr(
            "window.start AS hour_start",
            "n",
            "n_over_grace",
            "delays[0] AS p50_us",
            "delays[1] AS p90_us",
            "delays[2] AS p99_us",
        )
    )


def _roster_rows_per_alias(roster: DataFrame) -> DataFrame:
    alias_counts = roster.groupBy(F.expr("name_alias AS person")).agg(
        F.count("*").alias("roster_rows")
    )
    return broadcast_measured(alias_counts)


def funnel_by_rule(
    posts: DataFrame, recogniser: Recogniser, roster: DataFrame
) -> DataFrame:
    """Count the posts that reach each pipeline stage per feed rule tag. Untagged posts are grouped under null."""
    tags = "array_distinct(array_compact(transform(matching_rules, rule -> get_json_object(rule, '$.tag'))))"
    return (
        with_first_person(posts, recogniser)
        .groupBy("matching_rules", "person")
        .agg(F.count("*").alias("n"))
        .join(_roster_rows_per_alias(roster), "person", "left")
        .selectExpr("*", f"explode_outer({tags}) AS tag")
        .groupBy("tag")
        .agg(
            F.expr("sum(n) AS n_posts"),
            F.expr("sum(if(person IS NULL, 0, n)) AS n_with_person"),
            F.expr("sum(if(roster_rows IS NULL, 0, n)) AS n_with_player"),
            F.expr("sum(n * coalesce(roster_rows, 0)) AS n_mentions"),
        )
    )


def top_players(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most mentioned players per window, with their rank (`place`) and share of its mentions."""
    window = Window.partitionBy("window_start")
    rank_window = window.orderBy(F.desc("mentions"), F.asc_nulls_last("name_canonical"))
    return counts.select(
        "window_start",
        "window_end",
        F.row_number().over(rank_window).alias("place"),
        "name_canonical",
        "mentions",
        (F.col("mentions") / F.sum("mentions").over(window)).alias("mention_share"),
    ).filter(f"place <= {k}")


def detect_mention_spikes(
    lines: DataFrame,
    mentions: DataFrame,
    baseline_minutes: int = 30,
    min_history: int = 10,
    min_score: float = 4,
) -> DataFrame:
    """Find the minutes in which a player's mentions far exceed their mean over the preceding `baseline_minutes`.

    The baseline includes only minutes in which the feed delivered `lines` and requires at least `min_history` of them,
    so feed startup and outages are not treated as zero mentions. `expected` is the player's mean over those minutes,
    and `score` is the excess in Poisson standard deviations. The variance is smoothed by adding 1, so a player's
    first few mentions are not flagged as a spike.
    """
    minute = F.expr("floor(unix_seconds(received_at) / 60) AS minute")
    later_minutes = F.expr(
        f"explode(sequence(minute + 1, minute + {baseline_minutes})) AS minute"
    )
    history = (
        lines.select(minute).distinct().select(later_minutes).groupBy("minute").count()
    )
    counts = mentions.groupBy(minute, "name_canonical").agg(
        F.count("*").alias("mentions")
    )
    baseline_window = (
        Window.partitionBy("name_canonical")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    return (
        counts.withColumn(
            "earlier", F.zeroifnull(F.sum("mentions").over(baseline_window))
        )
        .join(history.filter(F.col("count") >= min_history), "minute")
        .withColumn("expected", F.col("earlier") / F.col("count"))
        .selectExpr(
            "timestamp_seconds(minute * 60) AS minute_start",
            "name_canonical",
            "mentions",
            "expected",
            "(mentions - expected) / sqrt(expected + 1) AS score",
        )
        .filter(f"score >= {min_score}")
    )


def find_unmatched_persons(
    posts: DataFrame, recogniser: Recogniser, roster: DataFrame
) -> DataFrame:
    """Report the persons who are recognised first in a post but match no roster alias.

    `n_hiding` counts those posts that mention a player later in the text.
    """
    alias_recogniser = build_name_list_recogniser(roster.select("name_alias"))
    remaining_text = F.expr("substring(post_text, person_start + length(person))")
    unmatched = posts_with_person(posts, recogniser).join(
        _roster_rows_per_alias(roster), "person", "left_anti"
    )
    return (
        with_recognised(unmatched, "later_alias", remaining_text, alias_recogniser)
        .groupBy("person")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("later_alias") != "").alias("n_hiding"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
