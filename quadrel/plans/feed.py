"""Batch reports over the full post feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.operators import feed_reports
from quadrel.operators.mentions import count_mentions
from quadrel.operators.person_model import fit_person_model
from quadrel.operators.summaries import find_frequent_values
from quadrel.plans.inputs import load_default_recogniser, extract_feed_mentions
from quadrel.scaling import rebalance_scan
from quadrel.sources.feed import parse_posts
from quadrel.sources.tables import read_table
from quadrel.storage import create_scratch_folder

HOLD_OUT_EVERY = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per player in five-minute windows sliding every two minutes, as one batch over the full feed."""
    return count_mentions(
        extract_feed_mentions(_lines(spark, data_dir), data_dir), "received_at"
    )


def window_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned players per window, with their share of the window's mentions."""
    return feed_reports.top_players(sliding_window_count(spark, data_dir), k=3)


def mention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute spikes in a player's mentions, which indicate match highlights."""
    lines = _lines(spark, data_dir)
    return feed_reports.detect_mention_spikes(
        lines, extract_feed_mentions(lines, data_dir)
    )


def mention_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that pass each stage of the mention pipeline, per feed rule."""
    posts = parse_posts(_lines(spark, data_dir))
    roster = read_table(spark, data_dir, "roster")
    return feed_reports.funnel_by_rule(
        posts, load_default_recogniser(spark, data_dir), roster
    )


def unmatched_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recognised persons with no roster match, to identify missing aliases and uncounted player mentions."""
    posts = parse_posts(_lines(spark, data_dir))
    roster = read_table(spark, data_dir, "roster")
    return feed_reports.find_unmatched_persons(
        posts, load_default_recogniser(spark, data_dir), roster
    )


def post_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of post arrival delay, to check whether the late-data grace period is long enough."""
    return feed_reports.arrival_delays(parse_posts(_lines(spark, data_dir)))


def frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors of more than 0.5% of posts, with post counts estimated to within 0.1% of the total."""
    authors = find_frequent_values(
        parse_posts(_lines(spark, data_dir)),
        "author_id",
        min_share=0.005,
        max_error=0.001,
    )
    return authors.withColumnRenamed("estimate", "n_posts")


def person_recogniser_learned(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save a model without the held-out labels, then predict the first person in each labelled post."""
    labels = read_table(spark, data_dir, "post_labels").filter("post_text IS NOT NULL")
    labels = labels.withColumn("held_out", F.expr(f"label_id % {HOLD_OUT_EVERY} = 0"))
    model = fit_person_model(labels.filter("NOT held_out"))
    model.publish(spark, model_folder or create_scratch_folder(spark, "person-model"))
    predicted_person = model.first_person(F.col("post_text"))
    return rebalance_scan(labels).select(
        "label_id", "held_out", predicted_person.alias("predicted_person")
    )
