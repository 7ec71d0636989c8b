"""Means and cross-products of a small set of variables: the sufficient statistics for a least-squares fit."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.scaling import collect_bounded

MAX_GROUPS = 10_000


class Moments(NamedTuple):
    """Row count, means and scatter matrix (the sums of products of the centred variables)."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        centred = rows - rows.mean(axis=0)
        return cls(len(rows), rows.mean(axis=0), centred.T @ centred)


def compute_moments(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the moments of non-null SQL expressions for each non-empty group. Without `by`, the only key is `()`."""
    n_variables = len(variables)
    values_sql = ", ".join(f"double({variable})" for variable in variables)
    index_pairs = [
        f"({i}, {j})" for i, j in combinations_with_replacement(range(n_variables), 2)
    ]
    # Explode to one row per scatter matrix element to keep the generated code small for any number of variables.
    moments_df = (
        df.selectExpr(*by, f"array({values_sql}) AS variables")
        .selectExpr("*", f"inline(array({', '.join(index_pairs)})) AS (i, j)")
        .groupBy(*by, "i", "j")
        .agg(
            F.count("*"),
            F.expr("avg(variables[i])"),
            F.expr("covar_pop(variables[i], variables[j])"),
        )
    )
    moments_by_group = {}
    for *key, i, j, n, mean, covariance in collect_bounded(
        moments_df, MAX_GROUPS * len(index_pairs), "moments of groups"
    ):
        moments = moments_by_group.setdefault(
            tuple(key),
            Moments(n, np.zeros(n_variables), np.zeros((n_variables, n_variables))),
        )
        moments.means[i] = mean
        moments.scatter[i, j] = moments.scatter[j, i] = n * covariance
    return moments_by_group
