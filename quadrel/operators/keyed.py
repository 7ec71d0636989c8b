"""Deduplication and conflict detection for tables that should have unique keys, such as a phenotype registry."""

from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.operators.matrix import GenotypeMatrix
from quadrel.scaling import broadcast_measured, materialize

Matrix = TypeVar("Matrix", bound=GenotypeMatrix)


class KeyedRows(NamedTuple):
    keyed: DataFrame
    rejected: DataFrame


def resolve_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per non-null key, with `n_copies` and `conflict`. Value columns are null for conflicting keys.

    A key's rows are identical exactly when their min equals their max. Partial aggregation makes this robust to skew.
    """
    record = f"struct({', '.join(f'`{name}`' for name in df.columns if name not in key_cols)})"
    return (
        df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.expr(f"if(min({record}) = max({record}), min({record}), NULL) AS agreed"),
            F.expr("count(*) AS n_copies"),
        )
        .select(*key_cols, "agreed.*", "n_copies", F.expr("agreed IS NULL AS conflict"))
    )


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> KeyedRows:
    """Deduplicate rows by key, adding `n_copies`. Rows with null or conflicting keys are rejected with a `reason`."""
    resolved = materialize(resolve_keys(df, *key_cols))
    conflicts = resolved.filter("conflict").select(
        *key_cols, F.lit("conflict").alias("reason")
    )
    has_null_key = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key_cols))
    rejected = (
        df.join(broadcast_measured(conflicts), list(key_cols), "left")
        .filter(has_null_key | F.isnotnull("reason"))
        .fillna("missing_key", ["reason"])
    )
    return KeyedRows(resolved.filter("NOT conflict").drop("conflict"), rejected)


def with_traits(matrix: Matrix, registry: DataFrame) -> Matrix:
    """Join the registry's columns onto the samples and add `match_status`: `matched`, `absent` or `conflict`.

    The registry is filtered to the cohort first, as it may list far more people than were genotyped.
    """
    cohort_registry = registry.join(matrix.samples, "sample_id", "left_semi")
    samples = matrix.samples.join(
        resolve_keys(cohort_registry, "sample_id"), "sample_id", "left"
    )
    status = F.expr(
        "CASE WHEN conflict THEN 'conflict' WHEN NOT conflict THEN 'matched' ELSE 'absent' END"
    )
    return matrix.with_samples(
        samples.withColumn("match_status", status).drop("conflict", "n_copies")
    )
