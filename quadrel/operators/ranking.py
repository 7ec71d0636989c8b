"""Global ranks, medians and running minima, computed without shuffling the table into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.functions.literals import nested_literal
from quadrel.scaling import materialize


@dataclass(frozen=True)
class Ranking:
    """`count` rows in sorted partitions, with a 1-based rank in `place`. Only one value per partition is collected."""

    _runs: DataFrame
    count: int

    @property
    def rows(self) -> DataFrame:
        return self._runs.drop("_run")

    def median(self, column: str) -> Column:
        """Return an aggregate over `rows` for the value at the middle rank, or the mean of the middle two."""
        return F.expr(
            f"avg(if(place IN ({(self.count + 1) // 2}, {self.count // 2 + 1}), {column}, NULL))"
        )

    def with_minimum_onwards(self, output_col: str, value: Column) -> DataFrame:
        """Return `rows` with the minimum of `value` over the current and all following rows in rank order."""
        partition_minima = dict(self._runs.groupBy("_run").agg(F.min(value)).collect())
        suffix_minima = [None] * (max(partition_minima, default=0) + 1)
        for partition_id in reversed(range(len(suffix_minima) - 1)):
            candidates = (
                partition_minima.get(partition_id + 1),
                suffix_minima[partition_id + 1],
            )
            suffix_minima[partition_id] = min(
                (minimum for minimum in candidates if minimum is not None), default=None
            )
        suffix_window = (
            Window.partitionBy("_run")
            .orderBy(F.desc("place"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        later_partitions_min = F.get(
            nested_literal(suffix_minima, "array<double>"), "_run"
        )
        return self._runs.withColumn(
            output_col, F.least(F.min(value).over(suffix_window), later_partitions_min)
        ).drop("_run")


def rank(df: DataFrame, order_by: Sequence[Column | str]) -> Ranking:
    """Assign global row numbers. End `order_by` with a unique key so that skewed values spread across partitions."""
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.min("place"), F.count("*")).collect()
    )
    start_ranks = list(
        accumulate((n_rows for _, _, n_rows in partition_stats), initial=1)
    )
    offsets = {
        partition_id: start_rank - first_id
        for (partition_id, first_id, _), start_rank in zip(partition_stats, start_ranks)
    }
    offset_array = nested_literal(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<bigint>",
    )
    return Ranking(
        sorted_df.withColumn("place", F.col("place") + F.get(offset_array, "_run")),
        start_ranks[-1] - 1,
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a 1-based rank in `place`. Each partition emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
