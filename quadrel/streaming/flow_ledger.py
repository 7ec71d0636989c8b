"""A persisted ledger of hourly audit metrics for the mention flow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrel.operators.mentions import Windows
from quadrel.scaling import save
from quadrel.storage import VersionedFolder
from quadrel.streaming.mention_flow import FlowTables

_COUNT_COLUMNS = (
    "n_lines",
    "n_dropped",
    "n_posts",
    "n_with_person",
    "n_mentions",
    "n_closed",
    "closed_mentions",
)
_SCHEMA = f"hour_start timestamp, {' bigint, '.join(_COUNT_COLUMNS)} bigint, rule string, latest_mention timestamp"
_MIN_TIMESTAMP_MICROS = -(1 << 55)


def update_ledger(
    tables: FlowTables, root: str, windows: Windows = Windows()
) -> DataFrame:
    """Incrementally update the ledger under `root` from a drained flow and return the persisted result.

    For each UTC hour of `ingested_at`, the ledger counts input lines, lines that failed and passed the named `rule`,
    posts with a person, mentions, and window count rows finalized by the hour's latest mention. Hours must arrive in
    order. Only the last recorded hour and later ones are recomputed, always from the flow's tables, so an interrupted
    update is safe to rerun.
    """
    spark = tables.posts.spark
    ledger_store = VersionedFolder(spark, root)
    ledger = spark.read.schema(_SCHEMA).parquet(
        *([ledger_store.current()] if ledger_store.versions() else [])
    )
    resume_hour, prior_mention_time = (
        F.timestamp_micros(F.lit(micros)) for micros in _get_resume_point(ledger)
    )
    is_recent = F.col("ingested_at") >= resume_hour
    hour = F.expr(
        "timestamp_seconds(floor(unix_seconds(ingested_at) / 3600) * 3600) AS hour_start"
    )

    line_counts = tables.posts.rule_counts(hour, where=is_recent).selectExpr(
        "hour_start",
        "rule",
        "n_passed + n_dropped AS n_lines",
        "n_dropped",
        "n_passed AS n_posts",
    )
    person_counts = (
        tables.persons.read()
        .filter(is_recent)
        .groupBy(hour)
        .agg(F.expr("count(*) AS n_with_person"))
    )
    by_hour = tables.mentions.read().filter(is_recent).groupBy(hour)
    mention_counts = by_hour.agg(
        F.expr("count(*) AS n_mentions"), F.expr("max(ingested_at) AS latest_mention")
    )
    watermark_delay = F.expr(f"INTERVAL {windows.grace}")
    newly_closed = tables.counts.read().filter(
        F.col("window_end") > prior_mention_time - watermark_delay
    )
    closed_counts = newly_closed.groupBy(
        (F.col("window_end") + watermark_delay).alias("due")
    ).agg(F.expr("count(*) AS n_closed"), F.expr("sum(mentions) AS closed_mentions"))
    # Attribute each window to the first hour with a mention at or after the window end plus the watermark delay.
    closing_hour = F.min("hour_start").over(
        Window.orderBy(F.coalesce("latest_mention", "due").desc())
    )
    timeline = mention_counts.unionByName(
        closed_counts, allowMissingColumns=True
    ).withColumn("hour_start", closing_hour)
    metrics = timeline.unionByName(line_counts, allowMissingColumns=True).unionByName(
        person_counts, allowMissingColumns=True
    )
    metrics_by_hour = metrics.filter("hour_start IS NOT NULL").groupBy("hour_start")
    totals = metrics_by_hour.agg(
        *(F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS),
        F.max("rule"),
        F.max("latest_mention"),
    )
    with ledger_store.publish() as folder:
        return save(
            ledger.filter(F.col("hour_start") < resume_hour).union(totals).coalesce(1),
            folder,
        )


def _get_resume_point(ledger: DataFrame) -> tuple[int, int]:
    """Return the last recorded hour and the latest mention time before that hour, in epoch microseconds."""
    preceding_hours = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    timestamps = ledger.select(
        "hour_start",
        F.max("latest_mention").over(preceding_hours).alias("earlier_mention"),
    )
    latest = timestamps.select(
        *(F.max(F.unix_micros(name)) for name in timestamps.columns)
    ).first()
    return tuple(
        _MIN_TIMESTAMP_MICROS if micros is None else micros for micros in latest
    )
