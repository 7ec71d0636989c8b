"""Cluster and classify samples by the ancestry scores in the array column `scores`."""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.literals import nested_literal
from quadrel.scaling import collect_bounded, materialize

MAX_POPULATIONS = 10_000

_MAX_ITERATIONS = 500
_SCORE_DIGITS = 9


class _KMeansRun(NamedTuple):
    """The state of one k-means run: its centres and the sum of squared distances before their last update."""

    cost: float
    centres: list[list[float]]


def cluster_samples(
    samples: DataFrame,
    dimensions: int,
    k: int = 5,
    seed: int = 0,
    restarts: int = 40,
    trial_iterations: int = 5,
) -> DataFrame:
    """Run k-means on the first `dimensions` scores and return `sample_id`, `cluster_no` and `centre_distance`.

    Clusters are numbered from 1 in order of their smallest sample id. A single run often converges to a poor local
    optimum, so `restarts` runs are updated together in one aggregation per iteration. After `trial_iterations`, only
    the lowest-cost run continues until convergence. Only cluster centres are collected to the driver.
    """
    # Round off floating-point noise so that identical samples have identical coordinates.
    coordinates = ", ".join(
        f"round(coalesce(get(scores, {i}), 0), {_SCORE_DIGITS})"
        for i in range(dimensions)
    )
    points = materialize(
        samples.selectExpr("sample_id", f"array({coordinates}) AS point")
    )
    runs = [_KMeansRun(0.0, [])] * restarts
    for _ in range(k):
        runs = _add_centres(points, runs, dimensions, seed)
    n_clusters = len(runs[0].centres)
    for _ in range(trial_iterations if n_clusters else 0):
        runs = _update_centres(points, runs, dimensions)
    best = min(runs)
    for _ in range(_MAX_ITERATIONS):
        (updated,) = _update_centres(points, [best], dimensions) or [best]
        if len(updated.centres) < n_clusters:
            (updated,) = _add_centres(points, [updated], dimensions, seed)
        elif np.allclose(updated.centres, best.centres, rtol=0, atol=1e-12):
            assigned = _assign_clusters(points, [updated], dimensions)
            return assigned.selectExpr(
                "sample_id",
                "cluster + 1 AS cluster_no",
                "sqrt(squared) AS centre_distance",
            )
        best = updated
    raise ArithmeticError(
        f"The clusters did not settle in {_MAX_ITERATIONS} iterations."
    )


def _assign_clusters(
    points: DataFrame, runs: list[_KMeansRun], dimensions: int
) -> DataFrame:
    """Return each point's nearest `cluster` and `squared` distance per `run`, or nulls if the run has no centres."""
    sq_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(dimensions)
    )
    all_centres = nested_literal(
        [run.centres for run in runs], "array<array<array<double>>>"
    )
    nearest = f"array_min(transform(centres, (centre, n) -> named_struct('squared', {sq_distance}, 'cluster', n)))"
    exploded = points.select("*", F.posexplode(all_centres).alias("run", "centres"))
    return exploded.withColumn("nearest", F.expr(nearest)).select(
        "sample_id", "point", "run", "nearest.*"
    )


def _add_centres(
    points: DataFrame, runs: list[_KMeansRun], dimensions: int, seed: int
) -> list[_KMeansRun]:
    """Add a centre to each run by k-means++ sampling (Arthur and Vassilvitskii 2007), unless all points are centres."""
    uniform = f"(shiftrightunsigned(xxhash64(sample_id, run, {len(runs[0].centres)}, {seed}), 12) + 1) / pow(2, 52)"
    candidates = _assign_clusters(points, runs, dimensions).filter(
        "nvl(squared, 1) > 0"
    )
    sampled = dict(
        candidates.groupBy("run")
        .agg(F.expr(f"max_by(point, ln({uniform}) / nvl(squared, 1))"))
        .collect()
    )
    return [
        _KMeansRun(run.cost, [*run.centres, sampled[n]]) if n in sampled else run
        for n, run in enumerate(runs)
    ]


def _update_centres(
    points: DataFrame, runs: list[_KMeansRun], dimensions: int
) -> list[_KMeansRun]:
    """Recompute centres as cluster means, dropping empty clusters. Centres are ordered by smallest sample id."""
    mean = F.array(*(F.avg(F.get("point", i)) for i in range(dimensions)))
    grouped = _assign_clusters(points, runs, dimensions).groupBy("run", "cluster")
    clusters = grouped.agg(
        F.min("sample_id"), F.sum("squared").alias("cost"), mean.alias("mean")
    ).drop("cluster")
    by_run = (
        list(rows)
        for _, rows in groupby(sorted(clusters.collect()), key=lambda row: row.run)
    )
    return [
        _KMeansRun(sum(row.cost for row in rows), [row.mean for row in rows])
        for rows in by_run
    ]


def predict_populations(
    samples: DataFrame, label: Column, dimensions: int
) -> DataFrame:
    """Add `predicted_population` using a classifier trained on the samples with a non-null string `label`.

    The model is diagonal linear discriminant analysis: each population is a Gaussian centred on its mean scores, with
    one pooled variance per component. It trains in one aggregation and supports single-sample populations.
    """

    def aggregate_scores(statistic: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{statistic}(scores[{i}])' for i in range(dimensions))})"
        )

    summary = (
        samples.filter(label.isNotNull())
        .groupBy(label.alias("label"))
        .agg(
            F.count("*").alias("n"),
            aggregate_scores("avg").alias("means"),
            aggregate_scores("var_pop").alias("variances"),
        )
    )
    populations = sorted(collect_bounded(summary, MAX_POPULATIONS, "populations"))
    if not populations:
        return samples.withColumn("predicted_population", F.lit(None).cast("string"))

    labels, sizes, means, variances = zip(*populations)
    means = np.array(means)
    pooled_var = (
        np.array(sizes) @ np.array(variances) / sum(sizes)
        + 1e-3 * means.var(axis=0)
        + 1e-12
    )
    discriminants = [
        {
            "label": name,
            "bias": np.log(size) - mean @ (mean / pooled_var) / 2,
            "slopes": (mean / pooled_var).tolist(),
        }
        for name, size, mean in zip(labels, sizes, means)
    ]
    score = " + ".join(
        ["d.bias", *(f"d.slopes[{i}] * scores[{i}]" for i in range(dimensions))]
    )
    model = nested_literal(
        discriminants,
        "array<struct<label: string, bias: double, slopes: array<double>>>",
    )
    return samples.withColumn("predicted_population", model).withColumn(
        "predicted_population",
        F.expr(
            f"array_max(transform(predicted_population, d -> struct({score}, d.label))).label"
        ),
    )
