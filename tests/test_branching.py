from collections import Counter

import numpy as np

from quadrel.functions.parity import EVEN, ODD, deterministic_randint
from quadrel.jobs.branching import draw_and_branch, read_branch, route_rows
from quadrel.plans import branches
from tests.helpers import collect_sorted_rows, run_sql


def test_draws_are_uniform_and_uncorrelated(spark):
    n = 40_000
    draws = (
        spark.range(n)
        .select(deterministic_randint("id", seed=0).alias("x"))
        .toArrow()["x"]
        .to_numpy()
    )
    counts = Counter(draws)
    assert set(counts) == set(range(1, 101))
    assert max(abs(count - n / 100) for count in counts.values()) <= 0.5 * n**0.5
    assert abs((draws % 2).sum() - n / 2) <= 2 * n**0.5
    assert abs(np.corrcoef(draws[1:], draws[:-1])[0, 1]) <= 4 / n**0.5


def test_draw_depends_on_seed_but_not_on_other_rows(spark, tmp_path):
    def collect_draws(runs, seed):
        return {
            row[:2]
            for output in draw_and_branch(runs, str(tmp_path), seed).values()
            for row in collect_sorted_rows(output)
        }

    runs = spark.range(200).toDF("run_id")
    subset = runs.filter("run_id > 150")
    all_draws = collect_draws(runs, seed=1)
    assert (
        collect_draws(subset.union(subset).repartition(3), seed=1)
        < all_draws
        != collect_draws(runs, seed=2)
    )


def test_follow_up_receives_only_runs_in_its_branch(spark, tmp_path):
    follow_ups = {
        ODD: lambda runs: runs.selectExpr("drawn_int % 2 AS remainder").distinct()
    }
    outputs = draw_and_branch(
        spark.range(50).toDF("run_id"), str(tmp_path), follow_ups=follow_ups
    )
    assert collect_sorted_rows(outputs[ODD]) == [(1,)]
    assert {row.drawn_int % 2 for row in outputs[EVEN].collect()} == {0}


def test_each_run_is_routed_to_one_branch_by_parity(spark, data_dir):
    rows = branches.parity_branch_job(spark, data_dir).collect()
    assert collect_sorted_rows([row[:1] for row in rows]) == collect_sorted_rows(
        run_sql(data_dir, "SELECT DISTINCT run_id FROM task_runs")
    )
    assert all(
        (row.is_odd, row.branch)
        == ((True, ODD) if row.drawn_int % 2 else (False, EVEN))
        for row in rows
    )


def test_rerun_overwrites_both_branches_even_when_one_is_empty(spark, tmp_path):
    for numbers, odd, even in [
        ([-3, 2, None], [(-3,)], [(2,), (None,)]),
        ([4], [], [(4,)]),
    ]:
        route_rows(
            spark.createDataFrame([(number,) for number in numbers], "n int"),
            "n",
            str(tmp_path),
        )
        assert [
            collect_sorted_rows(read_branch(spark, str(tmp_path), branch).select("n"))
            for branch in (ODD, EVEN)
        ] == [odd, even]
