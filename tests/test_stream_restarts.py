"""Check that stream restarts and micro-batch retries produce the same results as a single run."""

import pytest
from pyspark.errors import StreamingQueryException

from quadrel.plans import (
    branches,
    branches_sql,
    feed_streams,
    feed_streams_sql,
    flights,
    flights_sql,
)
from quadrel.sources.tables import stream_table
from quadrel.streaming.flight_load import load_arriving_flights
from quadrel.streaming.upserts import UpsertTable, merge_by_sum, upsert_new_rows
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    FLIGHT_HEADER,
    add_rows,
    assert_same_rows,
    timestamp_at_minute,
    make_numbered_lines,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def in_arrival_order(posts: list[tuple]) -> list[list[tuple]]:
    sorted_posts = sorted(posts, key=lambda post: (post[1], post[0]))
    return [sorted_posts[:200], sorted_posts[200:]]


def interleaved(rows: list[tuple]) -> list[list[tuple]]:
    return [rows[1::2], rows[::2]]


CASES = [
    (
        feed_streams.post_quality_metrics,
        feed_streams_sql.POST_QUALITY_METRICS,
        "posts",
        interleaved,
    ),
    (
        feed_streams.first_person_stream,
        feed_streams_sql.FIRST_PERSON_STREAM,
        "posts",
        interleaved,
    ),
    (
        feed_streams.mention_counts_upsert,
        feed_streams_sql.MENTION_COUNTS_UPSERT,
        "posts",
        interleaved,
    ),
    (
        feed_streams.mention_counts_deduplicated,
        feed_streams_sql.MENTION_COUNTS_DEDUPLICATED,
        "posts",
        in_arrival_order,
    ),
    (
        flights.flight_stream_load,
        flights_sql.FLIGHT_STREAM_LOAD,
        "flight_lines",
        interleaved,
    ),
    (
        branches.route_by_parity_stream,
        branches_sql.ROUTE_BY_PARITY_STREAM,
        "task_runs",
        interleaved,
    ),
]


@pytest.mark.parametrize(
    ("query", "sql", "table", "split"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_incremental_runs_match_reference_sql(
    spark, awkward_dir, tmp_path, query, sql, table, split
):
    tables = make_edge_case_tables()
    batches = split(tables.pop(table))
    input_dir = write_tables(tmp_path / "data", **tables)
    for batch in batches:
        add_rows(input_dir, table, batch)
        query(spark, input_dir, str(tmp_path / "stream"))
    assert_same_rows(
        query(spark, input_dir, str(tmp_path / "stream")), run_sql(awkward_dir, sql)
    )


@pytest.mark.parametrize(
    "query",
    [
        feed_streams.post_quality_metrics,
        feed_streams.mention_counts_upsert,
        feed_streams.player_reach,
    ],
)
def test_backlog_is_processed_in_bounded_batches_without_state_store(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    expected = collect_sorted_rows(query(spark, awkward_dir))
    monkeypatch.setattr("quadrel.sources.tables.BATCH_BYTES_PER_CORE", 1)
    assert collect_sorted_rows(query(spark, awkward_dir, str(tmp_path))) == expected
    assert len(list(tmp_path.glob("changes/v*"))) == 2
    assert not (tmp_path / "checkpoint/state").exists()


def test_batch_retry_after_write_is_idempotent_across_compactions(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "data")
    sum_by_run_id = merge_by_sum(["run_id"], "my_int")
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise OSError("stopped before the checkpoint")

    def run_stream() -> UpsertTable:
        task_runs_df = stream_table(spark, input_dir, "task_runs")
        return upsert_new_rows(
            task_runs_df,
            str(tmp_path / "totals"),
            merge=sum_by_run_id,
            prepare=sum_by_run_id,
            compact_every=2,
        )

    for batch_no in range(1, 5):
        add_rows(
            input_dir,
            "task_runs",
            [
                (0, timestamp_at_minute(batch_no), 10),
                (batch_no, timestamp_at_minute(batch_no), 1),
            ],
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            run_stream()
        table = run_stream()
        assert collect_sorted_rows(table.read()) == [
            (0, 10 * batch_no),
            *((run_id, 1) for run_id in range(1, batch_no + 1)),
        ]
        assert len(table.folders.live()) <= 2
    assert len(table.folders.superseded()) == 3


def test_invalid_flight_records_are_quarantined_once_with_reason(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data")
    for file_id, records in {
        1: ["1,2,3,A,B", "1,2", ""],
        2: ["1,,3,A,B", "1,2,3.5,A,B"],
    }.items():
        add_rows(
            input_dir,
            "flight_lines",
            make_numbered_lines({file_id: [FLIGHT_HEADER, *records]}),
        )
        loaded, quarantine = load_arriving_flights(
            stream_table(spark, input_dir, "flight_lines"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(loaded.read()) == [(1, 2, 3, "A", "B")]
    assert collect_sorted_rows(quarantine.read()) == [
        (1, 3, "field_count", "1,2"),
        (2, 2, "empty_field", "1,,3,A,B"),
        (2, 3, "bad_number", "1,2,3.5,A,B"),
    ]
