"""Scalability tests for shuffles, file scans and behaviour when size limits are exceeded."""

import re

import pytest

from quadrel import scaling
from quadrel.jobs import vcf_export
from quadrel.jobs.imports import merge_vcf
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.quality_filters import filter_variants
from quadrel.plans import (
    association,
    association_sql,
    deliveries,
    deliveries_sql,
    exploration,
    exploration_sql,
    feed,
    feed_streams,
    feed_streams_sql,
    flights,
    flights_sql,
    quality,
    quality_sql,
)
from quadrel.sources.catalog import write_bucketed
from quadrel.sources.matrix_store import (
    publish_matrix,
    read_matrix,
    read_published_matrix,
)
from quadrel.sources.tables import read_table
from quadrel.sources.vcf import VcfDelivery
from tests.helpers import (
    assert_same_rows,
    make_matrix_tables,
    get_physical_plan,
    run_sql,
    write_tables,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_ancestor_operators(plan: str, leaf_pattern: str) -> list[str]:
    """Return operator names from the line matching `leaf_pattern` up to the plan root. Exactly one line must match."""
    lines = plan.splitlines()
    (leaf_index,) = [
        index for index, line in enumerate(lines) if re.search(leaf_pattern, line)
    ]
    operators, depth = [], len(plan)
    for line in reversed(lines[: leaf_index + 1]):
        name_match = re.search("[A-Za-z]+", line)
        if name_match.start() < depth:
            operators.append(name_match[0])
            depth = name_match.start()
    return operators


@pytest.mark.parametrize(
    "query",
    [
        quality.hwe_test,
        quality.het_by_population,
        quality.quality_by_af_bin,
        association.association_scan_unadjusted,
        association.association_scan_covariates,
        association.association_scan_logistic,
    ],
)
def test_entries_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, awkward_dir, settings, query
):
    settings(NO_AUTOMATIC_BROADCAST)
    operators = get_ancestor_operators(
        get_physical_plan(query(spark, awkward_dir)), r"FileScan.*gt#"
    )
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_published_matrix_is_filtered_and_flattened_without_shuffling_entries(
    spark, awkward_dir, tmp_path, settings, monkeypatch
):
    publish_matrix(read_matrix(spark, awkward_dir), str(tmp_path), n_buckets=5)
    settings(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(
        "quadrel.operators.matrix.broadcast_measured", lambda variants: variants
    )
    matrix = read_published_matrix(spark, str(tmp_path))
    for entries_df in (
        filter_variants(matrix)[0].entries,
        matrix.flatten(["rsid"], []),
    ):
        operators = get_ancestor_operators(
            get_physical_plan(entries_df), r"FileScan.*gt#"
        )
        assert "SortMergeJoin" in operators and "Exchange" not in operators
    assert (
        matrix.flatten(["qual"], []).filter("qual = 30").count()
        == matrix.entries.count()
    )


def test_broadcast_hint_depends_on_measured_size(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 10_000)
    for length, is_hinted in ((1, True), (1500, False)):
        keys_df = spark.range(10).selectExpr(
            "id", f"repeat('A', {length}) AS allele", "array(id) AS nested"
        )
        assert (scaling.broadcast_measured(keys_df) is not keys_df) == is_hinted


def test_sample_broadcast_hint_depends_on_size_of_selected_columns(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 10_000)
    samples_df = spark.range(10).selectExpr("string(id) AS sample_id")
    matrix = GenotypeMatrix(spark.range(0), samples_df, spark.range(0))
    assert matrix.n_samples == 10
    matrix = matrix.annotate_samples(
        samples_df.selectExpr("*", "repeat('x', 1500) AS `long.note`")
    )
    expected_hints = {
        "1 AS number": True,
        "`long.note`": False,
        "'x' AS new": True,
        "repeat('x', 1500) AS new": False,
    }
    for expr, is_hinted in expected_hints.items():
        selected_df = matrix.samples.selectExpr("sample_id", expr)
        assert (matrix.sample_side(selected_df) is not selected_df) == is_hinted


def test_vcf_cells_are_expanded_without_a_shuffle_join(spark, awkward_dir, settings):
    settings(NO_AUTOMATIC_BROADCAST)
    assert "hashpartitioning" not in get_physical_plan(
        VcfDelivery(read_table(spark, awkward_dir, "vcf_lines")).entries()
    )


@pytest.mark.parametrize("is_published", [False, True])
def test_merge_shuffles_vcf_records_instead_of_entries(
    spark, awkward_dir, tmp_path, monkeypatch, is_published
):
    existing_matrix = read_matrix(spark, awkward_dir)
    plans = {}
    if is_published:
        existing_matrix = publish_matrix(existing_matrix, str(tmp_path / "stored"))

    def capture_plan_and_write(df, folder, key, n_buckets):
        plans[folder.rpartition("/")[2]] = get_physical_plan(
            df.repartition(n_buckets, *key)
        )
        write_bucketed(df, folder, key, n_buckets)

    monkeypatch.setattr(
        "quadrel.sources.matrix_store.write_bucketed", capture_plan_and_write
    )
    merge_vcf(
        existing_matrix,
        read_table(spark, awkward_dir, "vcf_lines"),
        str(tmp_path / "merged"),
    )

    incoming_ops, existing_ops = (
        get_ancestor_operators(plans["genotypes.parquet"], f"FileScan.*{column}#")
        for column in ("raw_line", "gt")
    )
    assert incoming_ops.count("Exchange") == 1 and incoming_ops.index(
        "Exchange"
    ) < incoming_ops.index("Generate")
    assert existing_ops.count("Exchange") == (0 if is_published else 1)
    assert len(
        list(tmp_path.glob("merged/*/genotypes.parquet/part*"))
    ) == scaling.get_shuffle_partition_count(spark)
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )


@pytest.mark.parametrize(
    ("n_variants", "n_tasks", "n_files"), [(50, 10, 5), (100, 20, 10)]
)
def test_export_aggregates_cells_in_bounded_partitions(
    spark, tmp_path, monkeypatch, n_variants, n_tasks, n_files
):
    data_dir = write_tables(
        tmp_path / "data", **make_matrix_tables([[0, 1, 2, None]] * n_variants)
    )
    plans = []

    def capture_plan_and_stage(df, purpose):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(n_tasks)
        plans.append(get_physical_plan(df))
        return scaling.stage(df, purpose)

    monkeypatch.setattr(vcf_export, "stage", capture_plan_and_stage)
    monkeypatch.setattr(vcf_export, "CELLS_PER_TASK", 20)
    monkeypatch.setattr(vcf_export, "CELLS_PER_FILE", 40)
    records_df = deliveries.vcf_export(spark, data_dir, str(tmp_path / "export"))

    assert_same_rows(records_df, run_sql(data_dir, deliveries_sql.VCF_EXPORT))
    operators = get_ancestor_operators(plans[0], r"FileScan.*gt#")
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("ObjectHashAggregate")
    assert f", {n_tasks}), REPARTITION_BY_NUM" in plans[0]
    assert len(list(tmp_path.glob("export/*/vcf/part*.vcf.gz"))) == n_files
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_scans_prune_unused_columns(spark, awkward_dir):
    assert "ReadSchema: struct<dp:int>" in get_physical_plan(
        exploration.depth_histogram(spark, awkward_dir)
    )


def test_each_post_is_parsed_and_searched_once(spark, awkward_dir):
    plan = get_physical_plan(feed.sliding_window_count(spark, awkward_dir))
    assert (plan.count("from_json("), plan.count("regexp_extract(")) == (1, 1)


OVER_LIMIT_CASES = [
    (exploration.entries_table, exploration_sql.ENTRIES_TABLE),
    (quality.matrix_quality_control, quality_sql.MATRIX_QUALITY_CONTROL),
    (association.association_discoveries, association_sql.ASSOCIATION_DISCOVERIES),
    (deliveries.matrix_merge_delivery, deliveries_sql.MATRIX_MERGE_DELIVERY),
    (feed_streams.mention_counts_upsert, feed_streams_sql.MENTION_COUNTS_UPSERT),
    (flights.scan_live_after_append, flights_sql.SCAN_LIVE_AFTER_APPEND),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    OVER_LIMIT_CASES,
    ids=[query.__name__ for query, _ in OVER_LIMIT_CASES],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, settings, monkeypatch, query, sql
):
    settings(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    assert_same_rows(query(spark, awkward_dir), run_sql(awkward_dir, sql))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(scaling.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        scaling.collect_bounded(spark.range(3), 2, "rows")
