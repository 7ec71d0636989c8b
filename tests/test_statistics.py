from fractions import Fraction
from itertools import accumulate, product
from math import factorial
from random import Random

import pytest
from pyspark.sql import functions as F

from quadrel.functions.distributions import neg_log10, student_t_p_value
from quadrel.functions.hardy_weinberg import hardy_weinberg_p_value
from quadrel.operators.ranking import rank
from quadrel.operators.scan_results import downsample_manhattan_points
from quadrel.operators.summaries import Bins, find_frequent_values, compute_histogram
from quadrel.plans import association, association_sql
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql


def exact_mid_p(hom_ref: int, het: int, hom_var: int) -> float:
    n = hom_ref + het + hom_var
    n_minor = het + 2 * min(hom_ref, hom_var)
    weights = {
        h: Fraction(
            2**h,
            factorial(h)
            * factorial((n_minor - h) // 2)
            * factorial(n - h - (n_minor - h) // 2),
        )
        for h in range(n_minor % 2, n_minor + 1, 2)
    }
    tail = sum(
        weight / (2 if weight == weights[het] else 1)
        for weight in weights.values()
        if weight <= weights[het]
    )
    return float(tail / sum(weights.values()))


def test_hardy_weinberg_matches_exact_fractions(spark):
    counts = [triple for triple in product(range(9), repeat=3) if any(triple)]
    counts += [
        (25, 50, 25),
        (37, 200, 85),
        (0, 108, 0),
        (400, 0, 400),
        (900, 1, 900),
        (0, 2000, 0),
    ]
    counts_df = spark.createDataFrame(counts, "a bigint, b bigint, c bigint")
    result_df = counts_df.withColumn("p", hardy_weinberg_p_value("a", "b", "c"))
    assert_same_rows(
        result_df,
        [(*triple, exact_mid_p(*triple)) for triple in counts],
        rel=1e-10,
        absolute=1e-300,
    )


def test_hardy_weinberg_handles_a_large_cohort_and_no_calls(spark):
    equilibrium_p, het_deficit_p, no_calls_p = (
        spark.range(1)
        .select(
            hardy_weinberg_p_value("125000", "250000", "125000"),
            hardy_weinberg_p_value("200000", "100000", "200000"),
            hardy_weinberg_p_value("id", "id", "id"),
        )
        .first()
    )
    assert (equilibrium_p, het_deficit_p, no_calls_p) == (
        pytest.approx(1, abs=0.005),
        0,
        None,
    )


def test_small_p_values_preserve_precision(spark):
    p_values = [
        student_t_p_value("2", "10"),
        student_t_p_value("-30", "200"),
        student_t_p_value("0", "5"),
    ]
    expected = (0.0733880347707403, 5.724161208827695e-76, 1, 300)
    assert tuple(
        spark.range(1).select(*p_values, neg_log10("0")).first()
    ) == pytest.approx(expected, rel=1e-10, abs=0)


def test_ranking_spreads_skewed_value_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "7"})
    rng = Random(3)
    rows = [
        (rng.choice([0.5, rng.random()]), key, rng.random() + key / 50)
        for key in range(400)
    ]
    ranking = rank(
        spark.createDataFrame(rows, "p double, key int, x double"), ["p", "key"]
    )
    rows.sort()
    suffix_minima = reversed(list(accumulate((x for _, _, x in reversed(rows)), min)))
    expected = [
        (*row, row_rank, minimum)
        for row_rank, (row, minimum) in enumerate(zip(rows, suffix_minima), 1)
    ]
    assert_same_rows(ranking.with_minimum_onwards("minimum", F.col("x")), expected)
    assert ranking.rows.select(ranking.median("x")).first()[0] == pytest.approx(
        (rows[199][2] + rows[200][2]) / 2
    )
    assert (
        ranking.rows.filter("p = 0.5").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_histogram_edges_are_exact(spark):
    edges_df = spark.range(8800 - 24, 10_000 + 48, 24)
    bins = compute_histogram(edges_df, Bins(0.88, 1), "id", "10000").collect()
    assert {row.bin: row.n for row in bins} == dict.fromkeys(range(-1, 51), 1) | {49: 2}


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 2300 THEN 'over'
                    WHEN id > 298300 THEN 'under' ELSE string(id) END"""
    rows = find_frequent_values(
        spark.range(300_000).selectExpr(f"{value_expr} AS v"), "v", 0.005, 0.001
    ).collect()
    assert {row.v: row.estimate for row in rows} == pytest.approx(
        {"hot": 100_000, "over": 1533}, abs=300
    )
    assert {row.n_total for row in rows} == {300_000}


def get_grid_cells(points: list[tuple], genome_end: int) -> list[tuple]:
    return [
        (500 * (point[4] - 1) // genome_end, int(10 * point[5])) for point in points
    ]


def assert_downsampled(downsampled: list[tuple], points: list[tuple]) -> None:
    is_significant = {point[:4]: point[6] for point in points}
    genome_end = max((point[4] for point in points), default=1)
    retained_keys = {point[:4] for point in downsampled}
    assert_same_rows(
        downsampled,
        [point[:6] for point in points if point[6] or point[:4] in retained_keys],
    )
    nonsignificant_points = [
        point for point in downsampled if not is_significant[point[:4]]
    ]
    occupied_cells = set(
        get_grid_cells([point for point in points if not point[6]], genome_end)
    )
    assert sorted(get_grid_cells(nonsignificant_points, genome_end)) == sorted(
        occupied_cells
    )


def test_downsampling_keeps_one_point_per_cell_and_all_significant_points(spark):
    rng = Random(5)
    neg_log10_p_values = [rng.choice([0.01, 0.05, 0.15, 7.4]) for _ in range(4000)]
    points = [
        ("1", pos, "A", "G", pos * 10**15, y, y > 7.3)
        for pos, y in enumerate(neg_log10_p_values, 1)
    ]
    columns = [
        "contig",
        "pos",
        "ref_allele",
        "alt_alleles",
        "genome_pos",
        "neg_log10_p",
        "significant",
    ]
    assert_downsampled(
        collect_sorted_rows(
            downsample_manhattan_points(spark.createDataFrame(points, columns))
        ),
        points,
    )


def test_downsampled_scan_is_subset_of_manhattan_points(spark, data_dir):
    points = collect_sorted_rows(run_sql(data_dir, association_sql.MANHATTAN_POINTS))
    assert_downsampled(
        collect_sorted_rows(association.manhattan_thinned(spark, data_dir)), points
    )
