"""The mention flow: a streaming pipeline from JSON posts to mention counts per player and closed window."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quadrel.operators.mentions import (
    Windows,
    count_mentions,
    posts_with_person,
    resolve_players,
)
from quadrel.operators.recognisers import Recogniser
from quadrel.scaling import save
from quadrel.sources.delimited import read_roster
from quadrel.sources.feed import HAS_TEXT, parse_feed, parse_posts, stream_feed
from quadrel.storage import VersionedFolder, make_folder, temporary_folder
from quadrel.streaming.runs import (
    StoredTable,
    append_new_rows,
    catch_up,
    get_small_state_settings,
    create_table_writer,
    with_settings,
)

TEXT_RULE = ("has_text", HAS_TEXT)


def ingest_posts(
    lines: DataFrame, folder: str, clock: Column | None = None
) -> StoredTable:
    """Append the feed's new posts to a table, setting `ingested_at` from `clock` (processing time by default).

    Lines without text are dropped and counted under `TEXT_RULE`.
    """
    return append_new_rows(_parse_with_ingestion_time(lines, clock), folder, TEXT_RULE)


def record_mentions(
    lines: DataFrame, roster_file: str, recogniser: Recogniser, folder: str
) -> StoredTable:
    """Extract mentions from the feed's new lines and append them to a table, without intermediate tables."""
    person_posts = posts_with_person(parse_posts(lines), recogniser)
    mentions = resolve_players(
        person_posts, read_roster(lines.sparkSession, roster_file)
    )
    return append_new_rows(
        mentions.select(
            "line_id", "post_id", "received_at", "person", "name_canonical"
        ),
        folder,
    )


def _parse_with_ingestion_time(lines: DataFrame, clock: Column | None) -> DataFrame:
    timestamp = F.current_timestamp() if clock is None else clock
    return parse_feed(lines).select(
        "line_id",
        "post_id",
        "post_text",
        "matching_rules",
        timestamp.alias("ingested_at"),
    )


@dataclass(frozen=True)
class FlowTables:
    posts: StoredTable
    roster: StoredTable
    persons: StoredTable
    mentions: StoredTable
    counts: StoredTable

    def register(self, namespace: str) -> None:
        """Register the tables in an existing catalog namespace, as `<namespace>.posts` and so on."""
        for name, table in vars(self).items():
            table.register(f"{namespace}.{name}")

    def current_counts(self, windows: Windows = Windows()) -> DataFrame:
        """Return stored counts for closed windows and partial counts for open ones, with a `closed` flag."""
        closed_counts = self.counts.read()
        (last_start_micros,) = closed_counts.agg(
            F.max(F.unix_micros("window_start"))
        ).first()
        cutoff = F.timestamp_micros(F.lit(last_start_micros).cast("long"))
        recent_mentions = self.mentions.read().filter(
            cutoff.isNull() | (F.col("ingested_at") > cutoff)
        )
        counts = count_mentions(recent_mentions, "ingested_at", windows)
        open_counts = counts.filter(cutoff.isNull() | (F.col("window_start") > cutoff))
        return closed_counts.withColumn("closed", F.lit(True)).union(
            open_counts.withColumn("closed", F.lit(False))
        )


@dataclass(frozen=True)
class RunningFlow:
    """The flow's tables and its four active streaming queries, in stage order."""

    tables: FlowTables
    stages: list[StreamingQuery]
    timekeeper: Future | None = None

    def drain(self) -> None:
        """Block until every stage has processed all available input."""
        for stage in self.stages:
            stage.processAllAvailable()

    def check(self) -> None:
        """Re-raise any exception from a streaming query or the heartbeat thread."""
        for stage in self.stages:
            if error := stage.exception():
                raise error
        if self.timekeeper and self.timekeeper.done():
            self.timekeeper.result()


@dataclass(frozen=True, eq=False)
class MentionFlow:
    """A pipeline that writes five tables under `output_folder`: posts, roster, posts with a person, mentions, counts.

    Each stage reads its upstream table incrementally and has its own checkpoint, so the flow can be stopped at any
    point and resumed. The roster is reloaded on every start. `clock` supplies each line's timestamp and defaults to
    ingestion time; a `recorded` feed is replayed using the `received_at` column.
    """

    spark: SparkSession
    feed_folder: str
    roster_file: str
    recogniser: Recogniser
    output_folder: str
    clock: Column | None = None
    recorded: bool = False
    windows: Windows = Windows()

    def run(self) -> FlowTables:
        """Process all available files through every stage, then stop."""
        tables, counts_writer = self._launch_to_mentions(catch_up)
        with ExitStack() as stack:
            if self.clock is None:
                stack.enter_context(self._tick(time.time()))
            catch_up(counts_writer)
        return tables

    @contextmanager
    def running(self, interval_seconds: float = 10) -> Iterator[RunningFlow]:
        """Run all stages with a processing-time trigger of `interval_seconds` until the block exits."""
        stages, stop_event = [], threading.Event()
        with ThreadPoolExecutor(1) as pool, ExitStack() as stack:

            def start_query(writer: DataStreamWriter) -> None:
                stages.append(
                    writer.trigger(
                        processingTime=f"{round(1000 * interval_seconds)} milliseconds"
                    ).start()
                )
                stack.callback(stages[-1].stop)

            tables, counts_writer = self._launch_to_mentions(start_query)
            start_query(counts_writer)
            stack.callback(stop_event.set)
            flow = RunningFlow(tables, stages)
            if self.clock is None:
                flow = replace(
                    flow,
                    timekeeper=pool.submit(
                        self._keep_time, flow, stop_event, interval_seconds
                    ),
                )
            yield flow
            flow.check()

    def _launch_to_mentions(
        self, launch: Callable[[DataStreamWriter], None]
    ) -> tuple[FlowTables, DataStreamWriter]:
        """Launch the first three stages in order, and return the tables and the writer for the counts stage."""

        def launch_stage(
            name: str, stream: DataFrame, rule: tuple[str, str] | None = None
        ) -> StoredTable:
            table, writer = create_table_writer(
                stream, f"{self.output_folder}/{name}", rule
            )
            launch(writer)
            return table

        with VersionedFolder(
            self.spark, f"{self.output_folder}/roster"
        ).publish() as folder:
            roster = StoredTable(
                self.spark,
                folder,
                save(read_roster(self.spark, self.roster_file), folder).schema,
            )
        # Concurrent stages must forward whole batches, or the watermark could advance past part of a batch.
        bounded = launch is catch_up
        # Only ingestion time is guaranteed to increase across the micro-batches of a delivery.
        lines = stream_feed(
            self.spark, self.feed_folder, self.recorded, bounded or self.clock is None
        )
        posts = launch_stage(
            "posts", _parse_with_ingestion_time(lines, self.clock), TEXT_RULE
        )
        persons = launch_stage(
            "persons", posts_with_person(posts.stream(bounded), self.recogniser)
        )
        resolved = resolve_players(persons.stream(bounded), roster.read())
        mentions = launch_stage(
            "mentions",
            resolved.select(
                "line_id", "post_id", "ingested_at", "person", "name_canonical"
            ),
        )

        events = mentions.stream(bounded=False)
        if self.clock is None:
            reader = self.spark.readStream.options(
                recursiveFileLookup=True, ignoreMissingFiles=True
            )
            heartbeats = reader.schema("ingested_at timestamp").parquet(
                make_folder(self.spark, self._ticks_folder)
            )
            events = events.unionByName(heartbeats, allowMissingColumns=True)
        counts = count_mentions(
            events.withWatermark("ingested_at", self.windows.grace),
            "ingested_at",
            self.windows,
        )
        closed_counts = with_settings(
            counts.filter("mentions > 0"), get_small_state_settings(self.spark)
        )
        table, writer = create_table_writer(
            closed_counts, f"{self.output_folder}/counts"
        )
        return (
            FlowTables(
                posts, roster, persons, mentions, replace(table, spark=self.spark)
            ),
            writer,
        )

    def _keep_time(
        self, flow: RunningFlow, stop_event: threading.Event, interval_seconds: float
    ) -> None:
        """Emit heartbeats while any window with a mention is open.

        The flow is drained first so that a heartbeat never advances the watermark past an in-flight post.
        """
        last_heartbeat = 0.0
        window_lifetime = F.expr(
            f"INTERVAL {self.windows.length} + INTERVAL {self.windows.grace}"
        )
        while not stop_event.wait(interval_seconds):
            now = time.time()
            flow.drain()
            in_open_window = (
                F.col("ingested_at")
                > F.timestamp_seconds(F.lit(last_heartbeat)) - window_lifetime
            )
            if not flow.tables.mentions.read().filter(in_open_window).isEmpty():
                with self._tick(now):
                    flow.stages[-1].processAllAvailable()
                last_heartbeat = now

    @contextmanager
    def _tick(self, now: float) -> Iterator[None]:
        """Write a temporary heartbeat row to advance the counts stage's watermark, which stalls on an idle feed."""
        with temporary_folder(self.spark, self._ticks_folder) as folder:
            heartbeat = F.timestamp_seconds(F.lit(now)).alias("ingested_at")
            self.spark.range(1, numPartitions=1).select(heartbeat).write.mode(
                "append"
            ).parquet(folder)
            yield

    @property
    def _ticks_folder(self) -> str:
        return f"{self.output_folder}/ticks"
