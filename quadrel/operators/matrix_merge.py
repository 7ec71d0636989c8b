"""Merge newly called variants into a genotype matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.scaling import broadcast_measured, materialize, rebalance_scan


def merge_matrices(
    existing: GenotypeMatrix, incoming: GenotypeMatrix
) -> GenotypeMatrix:
    """Upsert the `incoming` variants into `existing`, replacing matched variants along with all their entries.

    Columns that only `existing` has, such as the metrics of a cleaned matrix, are null for incoming rows.

    The returned entries are partitioned like a published matrix. Each side is repartitioned before the union, which
    preserves that partitioning, so Spark can skip the shuffle for a side that is already partitioned this way.
    """
    incoming_keys = broadcast_measured(incoming.variants.select(VARIANT_KEY))

    def drop_replaced(old: DataFrame) -> DataFrame:
        return old.join(incoming_keys, VARIANT_KEY, "left_anti").select(old.columns)

    def append_rows(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new, allowMissingColumns=True).select(old.columns)

    new_samples = incoming.samples.join(existing.samples, "sample_id", "left_anti")
    return GenotypeMatrix(
        append_rows(drop_replaced(existing.variants), incoming.variants),
        existing.samples.unionByName(new_samples, allowMissingColumns=True),
        append_rows(
            rebalance_scan(drop_replaced(existing.entries), by=VARIANT_KEY),
            rebalance_scan(incoming.entries, by=VARIANT_KEY),
        ),
    )


def merge_report(
    existing: GenotypeMatrix, incoming_variants: DataFrame, merged: GenotypeMatrix
) -> DataFrame:
    """Return the `outcome` (`added`, `replaced` or `kept`) and `n_called` for each variant in the merged matrix.

    For replaced variants, `n_compared` counts the samples called in both versions and `n_changed` counts those whose
    calls differ.
    """
    existing_keys = existing.variants.select(
        *VARIANT_KEY, F.lit("replaced").alias("outcome")
    )
    outcomes = materialize(
        incoming_variants.select(VARIANT_KEY)
        .join(existing_keys, VARIANT_KEY, "left")
        .fillna("added", ["outcome"])
    )
    replaced_keys = outcomes.filter("outcome = 'replaced'").select(VARIANT_KEY)
    differences = _compare_calls(existing, merged, replaced_keys, by=VARIANT_KEY)
    return (
        merged.summarise_variants({"n_called": F.count("gt")})
        .join(outcomes, VARIANT_KEY, "left")
        .join(differences, VARIANT_KEY, "left")
        .selectExpr(
            *VARIANT_KEY,
            "coalesce(outcome, 'kept') AS outcome",
            "coalesce(n_called, 0) AS n_called",
            *(
                f"if(outcome = 'replaced', coalesce({name}, 0), NULL) AS {name}"
                for name in ("n_compared", "n_changed")
            ),
        )
    )


def sample_concordance(existing: GenotypeMatrix, incoming: GenotypeMatrix) -> DataFrame:
    """Return `n_compared`, `n_changed` and `concordance` for each incoming sample, over the calls in both matrices."""
    common_keys = materialize(
        incoming.variants.select(VARIANT_KEY).join(
            existing.variants, VARIANT_KEY, "left_semi"
        )
    )
    return (
        incoming.samples.join(
            _compare_calls(existing, incoming, common_keys, by=["sample_id"]),
            "sample_id",
            "left",
        )
        .fillna(0, ["n_compared", "n_changed"])
        .withColumn("concordance", F.expr("1 - try_divide(n_changed, n_compared)"))
    )


def _compare_calls(
    old: GenotypeMatrix, new: GenotypeMatrix, variant_keys: DataFrame, by: list[str]
) -> DataFrame:
    """Count the calls made in both matrices and those that differ. Only the given variants' entries are joined."""
    keys = broadcast_measured(variant_keys)

    def select_calls(matrix: GenotypeMatrix, alias: str) -> DataFrame:
        called = matrix.entries.filter("gt IS NOT NULL").join(
            keys, VARIANT_KEY, "left_semi"
        )
        return called.selectExpr(*VARIANT_KEY, "sample_id", f"gt AS {alias}")

    # Force a sort-merge join: entries compress so well that Spark could underestimate their size and broadcast them.
    return (
        select_calls(old, "old_gt")
        .join(select_calls(new, "new_gt").hint("merge"), [*VARIANT_KEY, "sample_id"])
        .groupBy(by)
        .agg(
            F.expr("count(*) AS n_compared"),
            F.expr("count_if(old_gt != new_gt) AS n_changed"),
        )
    )
