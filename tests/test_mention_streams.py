"""All names and posts in these tests are synthetic."""

import os
import time as clock
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quadrel.operators.mentions import Windows
from quadrel.operators.recognisers import build_name_list_recogniser
from quadrel.plans import feed, feed_streams
from quadrel.plans.inputs import load_default_recogniser, extract_feed_mentions
from quadrel.plans.inputs_sql import MENTIONS, POSTS, WINDOWED_MENTIONS
from quadrel.sources.feed import stream_feed
from quadrel.sources.tables import stream_table
from quadrel.streaming.flow_ledger import update_ledger
from quadrel.streaming.mention_counts import count_by_event_time
from quadrel.streaming.mention_flow import MentionFlow, record_mentions
from quadrel.streaming.runs import append_new_rows
from tests.helpers import (
    add_rows,
    timestamp_at_minute,
    make_post_line,
    make_recorded_line,
    collect_sorted_rows,
    run_sql,
    write_lines,
    write_tables,
)


@pytest.fixture
def make_flow(spark, tmp_path):
    (tmp_path / "roster.csv").write_bytes(
        "name_alias,name_canonical\r\n朧,朧鞍\r\n珀,珀嶺".encode()
    )
    (tmp_path / "feed").mkdir()
    recogniser = build_name_list_recogniser(
        spark.createDataFrame([("朧",), ("珀",), ("審判",)], "person string")
    )
    feed_dir, roster_path, output_dir = (
        str(tmp_path / name) for name in ("feed", "roster.csv", "flow")
    )
    return lambda **options: MentionFlow(
        spark, feed_dir, roster_path, recogniser, output_dir, **options
    )


def collect_window_counts(counts) -> dict[tuple, int]:
    rows = collect_sorted_rows(counts)
    by_window = {
        ((start - timestamp_at_minute(0)).total_seconds() / 60, name): n
        for start, _, name, n in rows
    }
    assert len(by_window) == len(rows)
    return by_window


def test_flow_resumes_without_data_loss_or_duplicates(spark, make_flow, tmp_path):
    def ingest_file(name: str, *lines: tuple[float, str]):
        write_lines(
            tmp_path / "feed" / name,
            [
                make_recorded_line(timestamp_at_minute(minute), line)
                for minute, line in lines
            ],
        )
        return make_flow(clock=F.col("received_at"), recorded=True).run()

    first_run = ingest_file(
        "1.json",
        (0, make_post_line("朧")),
        (1, make_post_line("審判と朧")),
        (1, make_post_line("")),
        (1, '{"data":'),
    )
    assert collect_sorted_rows(first_run.posts.rule_counts()) == [("has_text", 3, 1)]
    assert collect_window_counts(first_run.counts.read()) == {}

    second_run = ingest_file(
        "2.json",
        (1, make_post_line("朧と珀")),
        (13, make_post_line("珀")),
        (99, make_post_line("審判")),
    )
    assert collect_sorted_rows(second_run.posts.rule_counts()) == [("has_text", 6, 1)]
    assert collect_window_counts(second_run.counts.read()) == {
        (-4, "朧鞍"): 1,
        (-2, "朧鞍"): 2,
    }

    (tmp_path / "roster.csv").write_text("name_alias,name_canonical\n審判,主審\n")
    third_run = ingest_file("3.json", (100, make_post_line("審判")))
    closed_counts = {
        (-4, "朧鞍"): 1,
        (-2, "朧鞍"): 2,
        (0, "朧鞍"): 2,
        (10, "珀嶺"): 1,
        (12, "珀嶺"): 1,
    }
    assert collect_window_counts(third_run.counts.read()) == closed_counts
    assert collect_sorted_rows(third_run.roster.read()) == [("審判", "主審")]

    third_run.register("default")
    row_counts = {"posts": 7, "roster": 1, "persons": 6, "mentions": 4, "counts": 5}
    assert {name: spark.table(name).count() for name in row_counts} == row_counts


def test_live_windows_close_in_order_while_feed_is_idle(make_flow, tmp_path):
    windows = Windows(length="2 seconds", slide="1 second", grace="3 seconds")

    def collect_totals(counts) -> list[tuple]:
        return collect_sorted_rows(counts.groupBy("name_canonical").sum("mentions"))

    with make_flow(windows=windows).running(interval_seconds=0.2) as running_flow:
        run_ids = [stage.runId for stage in running_flow.stages]
        expected_totals = []
        for alias, name in {"朧": "朧鞍", "珀": "珀嶺"}.items():
            os.rename(
                write_lines(tmp_path / "next", [make_post_line(alias), ""]),
                tmp_path / "feed" / f"{len(expected_totals)}.json",
            )
            expected_totals.append((name, 2))
            deadline = clock.monotonic() + 120
            while collect_totals(running_flow.tables.counts.read()) != expected_totals:
                running_flow.check()
                assert (
                    clock.monotonic() < deadline
                    and len(os.listdir(tmp_path / "flow/ticks")) <= 1
                )
                clock.sleep(0.5)
        assert [
            stage.runId for stage in running_flow.stages if stage.isActive
        ] == run_ids
    assert not any(stage.isActive for stage in running_flow.stages)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            running_flow.tables.posts.rule_counts("ingested_at")
        )
    ] == [("has_text", 1, 1)] * 2
    assert (
        collect_totals(
            make_flow(windows=windows).run().current_counts(windows).filter("closed")
        )
        == expected_totals
    )


def test_only_earlier_windows_close_and_ledger_survives_restart(make_flow, tmp_path):
    flow = make_flow(clock=F.col("received_at"), recorded=True)
    ledger_dir = str(tmp_path / "ledger")
    batches = [
        [(1, make_post_line("朧")), (2, "")],
        [(61, make_post_line("審判"))],
        [(121, make_post_line("珀"))],
    ]
    for batch_index, lines in enumerate(batches):
        write_lines(
            tmp_path / str(batch_index),
            [
                make_recorded_line(timestamp_at_minute(minute), line)
                for minute, line in lines
            ],
        )
    with flow.running(interval_seconds=0.1) as running_flow:
        for name in "01":
            os.rename(tmp_path / name, tmp_path / "feed" / name)
            running_flow.drain()
            update_ledger(running_flow.tables, ledger_dir)
        os.rename(tmp_path / "2", tmp_path / "feed/2")
        running_flow.stages[0].processAllAvailable()
    tables = flow.run()
    assert [
        row[:9] for row in collect_sorted_rows(update_ledger(tables, ledger_dir))
    ] == [
        (timestamp_at_minute(0), 2, 1, 1, 1, 1, 0, 0, "has_text"),
        (timestamp_at_minute(60), 1, 0, 1, 1, 0, 0, 0, "has_text"),
        (timestamp_at_minute(120), 1, 0, 1, 1, 1, 2, 2, "has_text"),
    ]
    window_states = collect_sorted_rows(
        tables.current_counts().select("name_canonical", "closed")
    )
    assert window_states == [("朧鞍", True)] * 2 + [("珀嶺", False)] * 2


def test_running_flow_counts_backlog_of_out_of_order_files_in_one_micro_batch(
    make_flow, tmp_path, monkeypatch
):
    monkeypatch.setattr("quadrel.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for file_index, minute in enumerate([59, *[1] * 11]):
        file = write_lines(
            tmp_path / "delivery" / f"{file_index}.json",
            [make_recorded_line(timestamp_at_minute(minute), make_post_line("朧"))],
        )
        os.utime(file, (timestamp_at_minute(file_index).timestamp(),) * 2)
    with make_flow(clock=F.col("received_at"), recorded=True).running(
        interval_seconds=0.1
    ) as running_flow:
        os.rename(tmp_path / "delivery", tmp_path / "feed/delivery")
        running_flow.drain()
    assert collect_window_counts(running_flow.tables.counts.read()) == {
        (-2, "朧鞍"): 11,
        (0, "朧鞍"): 11,
    }
    assert [
        batch.numInputRows
        for batch in running_flow.stages[0].recentProgress
        if batch.numInputRows
    ] == [12]


@pytest.mark.parametrize("burst", [0, 60])
def test_detects_only_injected_surge_in_constant_rate_feed_with_outage(
    spark, tmp_path, burst
):
    minutes = [
        minute
        for minute in [*range(40), *range(58, 100)]
        for _ in range(100 + burst * (minute == 65))
    ]
    posts = [
        (line_id, timestamp_at_minute(minute), make_post_line("朧"))
        for line_id, minute in enumerate(minutes)
    ]
    data_dir = write_tables(
        tmp_path, posts=posts, person_names=[("朧",)], roster=[("朧", "朧鞍")]
    )
    surges = [
        row[:4] for row in collect_sorted_rows(feed.mention_surges(spark, data_dir))
    ]
    assert surges == ([(timestamp_at_minute(65), "朧鞍", 160, 100)] if burst else [])


def test_deduplication_retracts_count_when_earlier_duplicate_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        person_names=[("朧",), ("珀",)],
        roster=[("朧", "朧鞍"), ("珀", "珀嶺")],
    )
    for line_id, alias, expected_name in [
        (9, "朧", "朧鞍"),
        (3, "珀", "珀嶺"),
        (5, "朧", "珀嶺"),
        (1, "朧", "朧鞍"),
    ]:
        add_rows(
            data_dir,
            "posts",
            [(line_id, timestamp_at_minute(1), make_post_line(alias, id="7"))],
        )
        counts = feed_streams.mention_counts_deduplicated(
            spark, data_dir, str(tmp_path / "counts")
        )
        assert collect_window_counts(counts) == {
            (-2, expected_name): 1,
            (0, expected_name): 1,
        }


def test_plain_feed_uses_file_mtime_as_received_at_even_for_old_files(spark, tmp_path):
    mtimes = {"new": timestamp_at_minute(100_000), "old": timestamp_at_minute(0)}
    for name, mtime in mtimes.items():
        os.utime(
            write_lines(tmp_path / "feed" / name, [name]),
            (mtime.timestamp(), mtime.timestamp()),
        )
        lines = append_new_rows(
            stream_feed(spark, str(tmp_path / "feed")), str(tmp_path / "lines")
        ).read()
    assert (
        dict(
            collect_sorted_rows(
                lines.filter("line_id IS NOT NULL").select("raw_line", "received_at")
            )
        )
        == mtimes
    )


def test_each_matching_roster_row_yields_one_mention_across_restarts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", person_names=[("朧",)])
    roster_path = tmp_path / "roster.csv"
    roster_path.write_bytes(
        'name_alias,name_canonical\r\n朧, a\r\n朧, a\r\n朧,\r\n朧,""\r\n朧 ,b\r\n,朧\r\n朧,007'.encode()
    )
    for line_id in (1, 2):
        add_rows(
            data_dir, "posts", [(line_id, timestamp_at_minute(0), make_post_line("朧"))]
        )
        lines = stream_table(spark, data_dir, "posts")
        table = record_mentions(
            lines,
            str(roster_path),
            load_default_recogniser(spark, data_dir),
            str(tmp_path / "mentions"),
        )
    expected = [
        (line_id, name) for line_id in (1, 2) for name in (" a", " a", None, "", "007")
    ]
    assert collect_sorted_rows(
        table.read().select("line_id", "name_canonical")
    ) == collect_sorted_rows(expected)


def test_late_mention_is_counted_only_in_open_windows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", person_names=[("朧",)], roster=[("朧", "朧鞍")]
    )
    batches = [
        ([0.5, 1.5], {}),
        ([12], {-4: 1}),
        ([0.7, 30], {-2: 3, 0: 3, 8: 1, 10: 1, 12: 1}),
        ([1, 60], {26: 1, 28: 1, 30: 1}),
    ]
    closed_counts = {}
    for event_minutes, newly_closed in batches:
        add_rows(
            data_dir,
            "posts",
            [
                (
                    0,
                    timestamp_at_minute(100),
                    make_post_line("朧", timestamp_at_minute(minute)),
                )
                for minute in event_minutes
            ],
        )
        mentions = extract_feed_mentions(
            stream_table(spark, data_dir, "posts", bounded=False), data_dir
        )
        closed_counts |= {(start, "朧鞍"): n for start, n in newly_closed.items()}
        assert (
            collect_window_counts(
                count_by_event_time(mentions, str(tmp_path / "counts")).read()
            )
            == closed_counts
        )


def test_post_ingestion_timestamp_is_set_once(spark, data_dir, tmp_path):
    started_at = datetime.now(UTC)
    posts = collect_sorted_rows(
        feed_streams.post_ingest_stream(spark, data_dir, str(tmp_path))
    )
    assert all(started_at <= post[-1] <= datetime.now(UTC) for post in posts)
    n_rules = "if(json_type(object, '$.matching_rules') = 'ARRAY', json_array_length(object, '$.matching_rules'), NULL)"
    expected = run_sql(
        data_dir,
        f"WITH {POSTS} SELECT line_id, post_id, post_text, {n_rules} FROM texts",
    )
    assert [post[:-1] for post in posts] == collect_sorted_rows(expected)
    assert (
        collect_sorted_rows(
            feed_streams.post_ingest_stream(spark, data_dir, str(tmp_path))
        )
        == posts
    )


def test_reach_approximates_distinct_author_count(spark, data_dir):
    sql = f"""
        WITH {MENTIONS}, timed AS (SELECT *, received_at AS moment FROM resolved), {WINDOWED_MENTIONS}
        SELECT window_start, window_end, name_canonical, count(*), count(DISTINCT author_id)
        FROM windowed GROUP BY ALL"""
    estimated = collect_sorted_rows(feed_streams.player_reach(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, sql))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.05
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = defaultdict(list)
    sql = f"""WITH {POSTS} SELECT date_trunc('hour', received_at), epoch_us(received_at) - epoch_us(created_at)
              FROM texts WHERE created_at IS NOT NULL"""
    for hour, delay in sorted(collect_sorted_rows(run_sql(data_dir, sql))):
        delays[hour].append(delay)
    rows = collect_sorted_rows(feed.post_delay_quantiles(spark, data_dir))
    assert {row[0] for row in rows} == set(delays)
    for hour, n, n_over_grace, *estimates in rows:
        assert (n, n_over_grace) == (
            len(delays[hour]),
            sum(delay > 600e6 for delay in delays[hour]),
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in [
                x
                for rank, x in enumerate(delays[hour], 1)
                if abs(rank - q * n) <= 0.001 * n + 1
            ]


def test_frequent_authors_are_within_error_bounds(spark, data_dir):
    authors = run_sql(
        data_dir,
        f"WITH {POSTS} SELECT author_id FROM texts WHERE author_id IS NOT NULL",
    )
    exact_counts = Counter(authors["author_id"].to_pylist())
    rows = feed.frequent_authors(spark, data_dir).collect()
    total = exact_counts.total()
    assert {author for author, n in exact_counts.items() if n > 0.005 * total} <= {
        row.author_id for row in rows
    }
    for author, n_posts, n_total in rows:
        assert (
            n_total == total
            and exact_counts[author] >= 0.004 * total
            and abs(n_posts - exact_counts[author]) <= 0.001 * total
        )


def test_deduplication_state_retains_ids_seen_while_roster_was_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        person_names=[("朧",)],
        posts=[(1, timestamp_at_minute(1), make_post_line("朧", id="7"))],
    )
    assert feed_streams.mention_counts_deduplicated(
        spark, data_dir, str(tmp_path / "counts")
    ).isEmpty()
    add_rows(data_dir, "roster", [("朧", "朧鞍")])
    add_rows(
        data_dir,
        "posts",
        [
            (2, timestamp_at_minute(11), make_post_line("朧", id="7")),
            (3, timestamp_at_minute(21), make_post_line("朧", id="8")),
        ],
    )
    counts = feed_streams.mention_counts_deduplicated(
        spark, data_dir, str(tmp_path / "counts")
    )
    assert collect_window_counts(counts) == {(18, "朧鞍"): 1, (20, "朧鞍"): 1}
