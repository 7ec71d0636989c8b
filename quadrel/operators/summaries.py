"""Descriptive statistics: numeric summaries, histograms and quantiles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row of counts and statistics over non-null values. `stdev` is the population standard deviation."""
    return df.selectExpr(
        f"count({column}) AS n",
        f"count_if({column} IS NULL) AS n_null",
        f"avg({column}) AS mean",
        f"stddev_pop({column}) AS stdev",
        f"min({column}) AS minimum",
        f"max({column}) AS maximum",
        f"sum({column}) AS total",
    )


@dataclass(frozen=True)
class Bins:
    """`count` equal-width bins from `low` to `high`. The bounds are treated as exact decimals, not binary floats."""

    low: float
    high: float
    count: int = 50

    def as_integers(self) -> tuple[int, int, int]:
        """Return the numerators of `low` and `high`, followed by their common denominator."""
        low = Fraction(str(self.low))
        high = Fraction(str(self.high))
        if low >= high or self.count < 1:
            raise ValueError(f"{self} is empty.")
        scale = lcm(low.denominator, high.denominator)
        return int(low * scale), int(high * scale), scale


def compute_histogram(
    df: DataFrame, bins: Bins, numerator: str, denominator: str = "1"
) -> DataFrame:
    """Return a histogram of the ratio of two integer columns, with columns `bin`, `bin_start`, `bin_end` and `n`.

    Binning uses integer arithmetic, so a value on an edge always falls in the bin that starts there. The last bin
    also includes `high`. Bins -1 and `bins.count` are the underflow and overflow bins. Empty bins are included.
    """
    low, high, scale = bins.as_integers()
    offset = f"(CAST(numerator AS decimal(20)) * {scale} - CAST(denominator AS decimal(20)) * {low})"
    span = f"(CAST(denominator AS decimal(20)) * {high - low})"
    bin_sql = f"""CASE WHEN {offset} < 0 THEN -1 WHEN {offset} > {span} THEN {bins.count}
                     ELSE least({offset} * {bins.count} div {span}, {bins.count - 1}) END"""
    # Pre-aggregate so the decimal arithmetic runs once per distinct pair instead of once per row.
    bin_counts = (
        df.selectExpr(f"{numerator} AS numerator", f"{denominator} AS denominator")
        .filter("numerator IS NOT NULL AND denominator > 0")
        .groupBy("numerator", "denominator")
        .agg(F.count("*").alias("n"))
        .selectExpr(f"int({bin_sql}) AS bin", "n")
    )
    zero_counts = df.sparkSession.range(-1, bins.count + 1, numPartitions=1).selectExpr(
        "int(id) AS bin", "0L AS n"
    )

    def build_edge_sql(bin_index: str) -> str:
        return f"({low * bins.count}D + {high - low}D * ({bin_index})) / {scale * bins.count}D"

    return (
        bin_counts.unionByName(zero_counts)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "bin",
            f"if(bin >= 0, {build_edge_sql('bin')}, NULL) AS bin_start",
            f"if(bin < {bins.count}, {build_edge_sql('bin + 1')}, NULL) AS bin_end",
            "n",
        )
    )


def compute_discrete_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the count `n` and the named quantiles per group for a low-cardinality column, such as read depth.

    Using value counts is exact and cheaper than a sketch per group. Only the counts are shuffled and sorted.
    """
    window = Window.partitionBy(*group_cols)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "so_far": F.sum("copies").over(window.orderBy(column)),
                "n": F.sum("copies").over(window),
            }
        )
        .groupBy(*group_cols, "n")
        .agg(
            *(
                F.expr(f"min(if(so_far >= {q} * n, {column}, NULL)) AS {name}")
                for name, q in quantiles.items()
            )
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return values found in more than `min_share` of non-null rows, with a count `estimate` and the exact `n_total`.

    Uses a mergeable frequent-items sketch in a single pass, without shuffling the distinct values. Estimates are off
    by at most `max_error * n_total`, and no value with a true share below `min_share - max_error` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share.")
    top_k = int(1 / (min_share - max_error)) + 1
    # Sketch error is at most 3.5 / max_items_tracked of the rows. Allow max_error / 2 on each side of the threshold.
    max_items_tracked = max(int(8 / max_error), top_k)
    return (
        df.filter(F.col(column).isNotNull())
        .selectExpr(
            f"approx_top_k({column}, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS n_total",
        )
        .selectExpr(f"inline(top) AS ({column}, estimate)", "n_total")
        .filter(f"estimate > {min_share - max_error / 2}D * n_total")
    )
