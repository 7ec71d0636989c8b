from collections import defaultdict
from os.path import relpath
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quadrel.jobs.flights import compare_delete_modes, load_valid_files
from quadrel.plans import flights
from quadrel.plans.flights_sql import ON_ROUTE
from quadrel.sources.deletable_table import DELETE_MODES, MARK, REWRITE, DeletableTable
from quadrel.sources.tables import read_table
from quadrel.storage import VersionedFolder, generate_unique_name
from tests.helpers import (
    FLIGHT_HEADER,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_lines,
)

SCHEMA = "code string NOT NULL, delay int"
ROWS = [
    ("a", 1, 1),
    ("a", 1, 1),
    ("b", None, 1),
    ("b", 9, 1),
    ("a", 1, 2),
    ("c", 9, 3),
    ("a", 1, 4),
    ("d", 9, 4),
]
ROWS_AFTER_DELETE = [row for row in ROWS if row[1] != 1]


def make_df(spark, rows):
    return spark.createDataFrame(
        rows, "code string, delay int, file_id bigint"
    ).coalesce(1)


@pytest.fixture
def make_table(spark, tmp_path):
    def create_table(delete_mode: str) -> DeletableTable:
        table = DeletableTable.create(
            spark,
            f"test_{generate_unique_name()}.t",
            SCHEMA,
            str(tmp_path),
            delete_mode,
        )
        table.append(make_df(spark, ROWS))
        return table

    return create_table


def snapshot_data_files(table: DeletableTable) -> dict[int, tuple[str, bytes]]:
    files = table.files().collect()
    return {
        file.file_id: (file.path, Path(file.path.removeprefix("file:")).read_bytes())
        for file in files
    }


def count_delete_marks(table: DeletableTable) -> int:
    return table.spark.table(f"{table.name}_marks").count()


def count_rows_on_disk(table: DeletableTable) -> dict[str, int]:
    table_dir = Path(table.folder.removeprefix("file:"))
    files_by_kind = {
        kind: (table_dir / kind).rglob("*.parquet") for kind in ("data", "marks")
    }
    return {
        kind: sum(pq.read_metadata(file).num_rows for file in files)
        for kind, files in files_by_kind.items()
    }


def inject_sql_failure(monkeypatch, spark, fragment: str) -> None:
    original_sql = spark.sql

    def fail_on_match(statement: str):
        if fragment in statement:
            raise OSError("stopped midway")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_match)


@pytest.mark.parametrize("delete_mode", DELETE_MODES)
def test_delete_is_idempotent_and_preserves_null_predicate_rows_and_unmatched_files(
    spark, make_table, delete_mode
):
    table = make_table(delete_mode)
    before = snapshot_data_files(table)
    table.delete("delay = 1")
    after = snapshot_data_files(table)
    DeletableTable(spark, table.name).delete("delay = 1")

    assert_same_rows(table.read(), ROWS_AFTER_DELETE)
    assert_same_rows(spark.table(f"{table.name}_live"), ROWS_AFTER_DELETE)
    assert snapshot_data_files(table) == after
    unchanged = {file_id for file_id in after if after[file_id] == before[file_id]}
    expected = {REWRITE: ({1, 3, 4}, {3}, 0), MARK: ({1, 2, 3, 4}, {1, 2, 3, 4}, 4)}
    assert (set(after), unchanged, count_delete_marks(table)) == expected[delete_mode]


@pytest.mark.parametrize("delete_mode", DELETE_MODES)
def test_delete_all_does_not_affect_later_appends(spark, make_table, delete_mode):
    table = make_table(delete_mode)
    table.delete("true")
    assert table.read().isEmpty()
    table.append(make_df(spark, ROWS).drop("file_id"))
    assert_same_rows(table.read().drop("file_id"), [row[:2] for row in ROWS])


def test_interrupted_rewrite_can_be_retried(spark, make_table, monkeypatch):
    table = make_table(REWRITE)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped midway"):
        inject_sql_failure(patch, spark, "SET LOCATION")
        table.delete("delay = 1")
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(spark.table(f"{table.name}_live"), ROWS)
    table.delete("delay = 1")
    assert_same_rows(table.read(), ROWS_AFTER_DELETE)
    assert count_rows_on_disk(table) == {"data": len(ROWS_AFTER_DELETE), "marks": 0}


def test_reattach_loses_no_data_after_failure_before_catalog_swap(
    spark, make_table, tmp_path, monkeypatch
):
    table = make_table(REWRITE)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped midway"):
        inject_sql_failure(patch, spark, "SET LOCATION")
        table.delete("delay = 1")
    table.delete("false")
    assert_same_rows(
        DeletableTable.attach(spark, table.name, SCHEMA, str(tmp_path), REWRITE).read(),
        ROWS_AFTER_DELETE,
    )


def test_purge_interrupted_before_dropping_marks_keeps_live_rows_visible(
    spark, make_table, monkeypatch
):
    table = make_table(MARK)
    table.delete("delay = 1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped midway"):
        patch.setattr(
            DeletableTable, "superseded", Mock(side_effect=OSError("stopped midway"))
        )
        table.purge()
    assert_same_rows(table.read(), ROWS_AFTER_DELETE)
    files_after_purge = snapshot_data_files(table)
    table.purge()
    assert (snapshot_data_files(table), count_delete_marks(table)) == (
        files_after_purge,
        0,
    )
    table.delete("code = 'b'")
    assert_same_rows(table.read(), [("c", 9, 3), ("d", 9, 4)])


def test_purge_skips_files_below_threshold_and_keeps_their_marks(make_table):
    table = make_table(MARK)
    table.delete("delay = 9")
    before = snapshot_data_files(table)
    table.purge(min_marked_share=0.5)
    after = snapshot_data_files(table)
    assert {file_id: after[file_id] == before[file_id] for file_id in after} == {
        1: True,
        2: True,
        4: False,
    }
    assert count_delete_marks(table) == 1
    assert_same_rows(table.read(), [row for row in ROWS if row[1] != 9])


def test_purge_removes_only_superseded_table_files(make_table):
    table = make_table(MARK)
    table.delete("delay = 1")
    assert table.listing().filter("file_kind = 'marks'").count() == 3
    unrelated_file = Path(
        snapshot_data_files(table)[2][0].removeprefix("file:")
    ).with_name("_notes.txt")
    unrelated_file.write_text("not the table's")
    table.purge()
    assert count_rows_on_disk(table) == {"data": len(ROWS_AFTER_DELETE), "marks": 0}
    assert unrelated_file.exists() and table.superseded().isEmpty()


def test_superseded_files_from_previous_run_are_reported_but_not_removed(
    spark, make_table, monkeypatch
):
    table = make_table(REWRITE)
    monkeypatch.setattr("quadrel.sources.deletable_table._own_writes", defaultdict(set))
    table.delete("delay = 1")
    assert_same_rows(table.read(), ROWS_AFTER_DELETE)
    assert_same_rows(spark.table(f"{table.name}_live"), ROWS_AFTER_DELETE)
    assert collect_sorted_rows(table.superseded().select("file_id")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_catalog_statement_count_is_independent_of_file_count(
    spark, make_table, monkeypatch
):
    table = make_table(REWRITE)
    table.append(
        make_df(
            spark, [(code, 5, file_id) for file_id in range(10, 30) for code in "xy"]
        )
    )
    monkeypatch.setattr(spark, "sql", Mock(side_effect=spark.sql))
    table.delete("code = 'd'")
    single_file_call_count = spark.sql.call_count
    table.delete("code = 'x'")
    assert spark.sql.call_count == 2 * single_file_call_count


def test_listings_account_for_every_row_and_mark(spark, data_dir):
    ((n_total, n_matches),) = collect_sorted_rows(
        run_sql(data_dir, f"SELECT count(*), count(*) FILTER {ON_ROUTE} FROM flights")
    )
    listing = {
        row[:3]: row[3:]
        for row in flights.table_location_listing(spark, data_dir).collect()
    }
    assert len(listing) == 12
    for (mode, phase, kind), (n_rows, n_files, n_bytes) in listing.items():
        n_marks = n_matches if (mode, phase) == (MARK, "deleted") else 0
        assert n_rows == (
            n_marks
            if kind == "marks"
            else n_total if phase == "loaded" else n_total - n_matches + n_marks
        )
        assert bool(n_rows) == bool(n_files) == bool(n_bytes)
    assert listing[MARK, "loaded", "data"] == listing[MARK, "deleted", "data"]
    assert listing[REWRITE, "deleted", "data"] == listing[REWRITE, "purged", "data"]


def test_null_in_required_column_fails_entire_append(spark, make_table):
    table = make_table(REWRITE)
    with pytest.raises(PySparkException, match="Required column code is null"):
        table.append(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id < 99, 'x', NULL) AS code", "1 AS delay"
            )
        )
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize("delete_mode", DELETE_MODES)
def test_attach_recovers_table_and_excludes_rejected_appends(
    spark, make_table, tmp_path, delete_mode
):
    table = make_table(delete_mode)
    table.delete("delay = 1")
    table.purge(min_marked_share=1)
    table.append(make_df(spark, [("a", 1, 5)]))
    with pytest.raises(ValueError, match="already has the file_id 3"):
        table.append(make_df(spark, [("x", 0, 3), ("x", 0, 6)]))
    spark.sql(f"DROP NAMESPACE {table.name.partition('.')[0]} CASCADE")
    recovered = DeletableTable.attach(
        spark, table.name, SCHEMA, str(tmp_path), delete_mode
    )
    assert_same_rows(recovered.read(), [*ROWS_AFTER_DELETE, ("a", 1, 5)])


def test_relative_location_with_special_characters_resolves_against_working_directory(
    spark, tmp_path
):
    table = DeletableTable.create(
        spark,
        f"test_{generate_unique_name()}.t",
        SCHEMA,
        relpath(tmp_path / "it's here"),
        MARK,
    )
    table.append(make_df(spark, ROWS))
    table.delete("delay = 1")
    table.purge(min_marked_share=1)
    assert_same_rows(table.read(), ROWS_AFTER_DELETE)


def test_only_external_tables_are_replaced(spark, make_table, tmp_path):
    table = make_table(MARK)
    assert (
        DeletableTable.create(spark, table.name, SCHEMA, str(tmp_path), REWRITE)
        .read()
        .isEmpty()
    )
    assert DeletableTable(spark, table.name).delete_mode == REWRITE
    spark.range(3).write.saveAsTable(f"{table.name}_managed")
    with pytest.raises(ValueError, match="not an external table"):
        DeletableTable.create(
            spark, f"{table.name}_managed", SCHEMA, str(tmp_path), MARK
        )
    assert spark.table(f"{table.name}_managed").count() == 3


def test_comparison_results_match_across_delete_modes_and_reruns(spark, tmp_path):
    write_lines(
        tmp_path / "csv/1.csv",
        [FLIGHT_HEADER, "01011245,6,602,ATL,IAD", "", "1,-8,1,IAD,ATL", "1,NA,1,A,B"],
    )
    write_lines(tmp_path / "csv/2.csv", [FLIGHT_HEADER, "1,-8,1,IAD,ATL"])
    arguments = (
        spark,
        str(tmp_path / "csv"),
        str(tmp_path / "tables"),
        f"test_{generate_unique_name()}",
        "copied",
        "marked",
    )
    routes = [("ATL", "IAD", 1, 0, 0), ("IAD", "ATL", 2, 2, -16)]
    expected = [(mode, *route) for mode in DELETE_MODES for route in routes]
    for _ in range(2):
        assert_same_rows(compare_delete_modes(*arguments), expected)

    comparison_dir = VersionedFolder(
        spark, str(tmp_path / "tables/comparison")
    ).current()
    paths = defaultdict(set)
    for mode in DELETE_MODES:
        for phase in ("before", "after"):
            for file in spark.read.parquet(
                f"{comparison_dir}/{mode}_files_{phase}.parquet"
            ).collect():
                paths[mode, phase, file.file_kind].add((file.path, file.n_bytes))
    assert paths[MARK, "before", "data"] == paths[MARK, "after", "data"]
    assert paths[REWRITE, "before", "data"] != paths[REWRITE, "after", "data"]
    assert (
        not paths[MARK, "before", "marks"] and len(paths[MARK, "after", "marks"]) == 1
    )
    rejected = spark.read.parquet(f"{comparison_dir}/rejected.parquet")
    assert collect_sorted_rows(rejected.drop("file_id")) == [
        (5, "bad_number", "1,NA,1,A,B")
    ]


def test_strict_load_records_rejection_reason_per_file(spark, awkward_dir, tmp_path):
    load_valid_files(
        read_table(spark, awkward_dir, "flight_lines"),
        str(tmp_path),
        f"test_{generate_unique_name()}.t",
    )
    validation_results = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path / 'loads')).current()}/verdicts.parquet"
    )
    reasons = dict(collect_sorted_rows(validation_results.select("file_id", "reason")))
    assert reasons == {1: None, 2: "field_count", 3: None, 4: "empty_field"}


def test_delete_marks_reference_exactly_the_matching_rows(spark, data_dir):
    marks = collect_sorted_rows(flights.delete_mark(spark, data_dir))
    assert_same_rows(
        [(mark[0], *mark[2:]) for mark in marks],
        run_sql(data_dir, f"FROM flights WHERE {ON_ROUTE}"),
    )
    row_counts = dict(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT file_id, count(*) FROM flights GROUP BY file_id")
        )
    )
    assert len(
        {mark[:2] for mark in marks if 0 <= mark[1] < row_counts[mark[0]]}
    ) == len(marks)


def test_file_changes_are_consistent_with_per_file_match_counts(spark, data_dir):
    sql = f"""
        SELECT delete_mode, file_id,
            CASE WHEN n_matches = 0 THEN 'untouched' WHEN delete_mode = 'mark' THEN 'marked'
                 WHEN n_matches = n THEN 'removed' ELSE 'replaced' END,
            n, n_matches, if(delete_mode = 'mark', n, n - n_matches)
        FROM (SELECT unnest(['rewrite', 'mark']) AS delete_mode, file_id, count(*) AS n,
                  count(*) FILTER {ON_ROUTE} AS n_matches FROM flights GROUP BY file_id)"""
    changes = flights.delete_file_changes(spark, data_dir).collect()
    assert_same_rows([change[:6] for change in changes], run_sql(data_dir, sql))
    for change in changes:
        assert change.bytes_before > 0 and (change.bytes_after == 0) == (
            change.file_change == "removed"
        )
        assert (
            change.file_change in ("removed", "replaced")
            or change.bytes_after == change.bytes_before
        )
