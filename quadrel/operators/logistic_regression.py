"""Per-variant logistic regression for binary traits.

Samples with the same outcome and covariates form a *pattern*. The likelihood depends only on the sample count per
pattern and dosage, so Spark aggregates the entries to those counts and the tasks run Newton-Raphson on them. This is
efficient for categorical covariates. With a continuous covariate, each sample is its own pattern and the aggregation
does not reduce the data.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import dosage
from quadrel.functions.distributions import normal_p_value
from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.blocks import (
    VARIANT_KEY_SCHEMA,
    collect_numeric_matrix,
    row_blocks,
)
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.ranking import rank

# A larger log odds ratio indicates complete or near-complete separation, which invalidates the test.
MAX_COEFFICIENT = 10.0

_MAX_ITERATIONS = 60
_MAX_STEP = 2.0
_CONVERGENCE_TOLERANCE = 1e-9
_SINGULARITY_TOLERANCE = 1e-11
_COUNT_COLUMNS = ("n_0", "n_1", "n_2")


def logistic_scan(
    matrix: GenotypeMatrix, trait: str, covariates: Sequence[str] = ()
) -> DataFrame:
    """Regress a boolean trait on each variant's dosage, the covariates and an intercept, and apply the Wald test.

    Samples with a null trait or covariate are excluded. Missing and filtered calls are mean-imputed.
    Returns the variant key, `n`, `beta`, `standard_error` and `p_value`. The last three are null if the variant has
    no calls, the likelihood has no finite, unique maximum, or a coefficient exceeds `MAX_COEFFICIENT` in magnitude.
    """
    names = [f"var_{i}" for i in range(1 + len(covariates))]
    exprs = (
        f"double({variable}) AS {name}"
        for variable, name in zip([f"boolean({trait})", *covariates], names)
    )
    matrix = matrix.with_saved_samples()
    samples = matrix.samples.selectExpr("sample_id", *exprs)
    patterns_df = rank(samples.dropna().groupBy(names).count(), names).rows.withColumn(
        "pattern", F.col("place") - 1
    )
    patterns = collect_numeric_matrix(patterns_df.drop("place"), order="pattern")
    sample_patterns = samples.join(matrix.sample_side(patterns_df), names, "left")

    counts = {
        name: F.count_if(dosage() == n_copies)
        for n_copies, name in enumerate(_COUNT_COLUMNS)
    }
    # The collected list is bounded: each variant has at most one element per pattern.
    contingency_tables = (
        matrix.summarise_groups(
            counts, sample_patterns.select("sample_id", "pattern"), ["pattern"]
        )
        .where("pattern IS NOT NULL AND n_0 + n_1 + n_2 > 0")
        .groupBy(VARIANT_KEY)
        .agg(F.collect_list(F.struct("pattern", *_COUNT_COLUMNS)).alias("cells"))
    )
    fits = contingency_tables.mapInArrow(
        partial(
            _fit_batches, shared_patterns=matrix.spark.sparkContext.broadcast(patterns)
        ),
        f"{VARIANT_KEY_SCHEMA}, beta double, standard_error double",
    )
    return matrix.variants.join(fits, VARIANT_KEY, "left").select(
        *VARIANT_KEY,
        F.lit(int(patterns[:, -1].sum())).cast("bigint").alias("n"),
        "beta",
        "standard_error",
        normal_p_value("beta / standard_error").alias("p_value"),
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], shared_patterns
) -> Iterator[pa.RecordBatch]:
    patterns = shared_patterns.value
    outcome = patterns[:, 0]
    pattern_sizes = patterns[:, -1]
    covariates = np.column_stack([np.ones(len(patterns)), patterns[:, 1:-1]])
    for block in row_blocks(
        batches, cells_per_row=len(patterns) * (4 + covariates.shape[1])
    ):
        cells = block["cells"].flatten()
        cell_indices = (
            block["cells"].value_parent_indices().to_numpy(),
            cells.field("pattern").to_numpy(),
        )
        call_counts = np.zeros((len(block), len(patterns), 3))
        call_counts[cell_indices] = np.column_stack(
            [cells.field(name) for name in _COUNT_COLUMNS]
        )
        # The fourth dosage is the variant's mean, imputed for the samples in each pattern that have no call.
        counts = np.dstack([call_counts, pattern_sizes - call_counts.sum(axis=2)])
        dosages = np.tile(np.arange(4.0), (len(block), 1))
        dosages[:, 3] = (
            call_counts.sum(axis=1) @ np.arange(3.0) / call_counts.sum(axis=(1, 2))
        )
        results = (
            pa.array(values, from_pandas=True)
            for values in _fit_newton_raphson(counts, dosages, covariates, outcome)
        )
        yield pa.record_batch(
            [*block.select(VARIANT_KEY).columns, *results],
            [*VARIANT_KEY, "beta", "standard_error"],
        )


def _fit_newton_raphson(
    counts: np.ndarray, dosages: np.ndarray, covariates: np.ndarray, outcome: np.ndarray
) -> np.ndarray:
    """Return the dosage coefficient and standard error for each variant in a block, or NaN where the fit fails."""
    results = np.full((2, len(counts)), np.nan)
    active = np.arange(len(counts))
    coefficients = np.zeros((len(counts), 1 + covariates.shape[1]))
    for _ in range(_MAX_ITERATIONS):
        gradient, information = _derivatives(
            coefficients, counts[active], dosages[active], covariates, outcome
        )
        scale = np.sqrt(np.einsum("vii->vi", information)).clip(1e-150)
        is_invertible = (
            np.linalg.eigvalsh(information / scale[:, :, None] / scale[:, None, :])[
                :, 0
            ]
            > _SINGULARITY_TOLERANCE
        )
        covariance = np.linalg.inv(information[is_invertible])
        step = np.einsum("vij,vj->vi", covariance, gradient[is_invertible])
        step_norm = np.abs(step).max(axis=1)
        active = active[is_invertible]
        coefficients = (
            coefficients[is_invertible]
            + step / np.maximum(1, step_norm / _MAX_STEP)[:, None]
        )

        converged = step_norm < _CONVERGENCE_TOLERANCE
        is_valid = converged & (np.abs(coefficients).max(axis=1) <= MAX_COEFFICIENT)
        results[:, active[is_valid]] = coefficients[is_valid, 0], np.sqrt(
            covariance[is_valid, 0, 0]
        )
        active = active[~converged]
        coefficients = coefficients[~converged]
        if not len(active):
            break
    return results


def _derivatives(
    coefficients, counts, dosages, covariates, outcome
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient and information matrix per variant, with dosage as the first coefficient."""
    x = dosages[:, None, :]
    log_odds = (
        coefficients[:, :1, None] * x + (coefficients[:, 1:] @ covariates.T)[:, :, None]
    )
    p_case = np.exp(-np.logaddexp(0, -log_odds))
    p_control = np.exp(-np.logaddexp(0, log_odds))
    residuals = counts * np.where(outcome[:, None] > 0, p_control, -p_case)
    weights = counts * p_case * p_control

    gradient = np.column_stack(
        [(residuals * x).sum(axis=(1, 2)), residuals.sum(axis=2) @ covariates]
    )
    information = np.empty((*gradient.shape, gradient.shape[1]))
    information[:, 0, 0] = (weights * x * x).sum(axis=(1, 2))
    information[:, 0, 1:] = information[:, 1:, 0] = (weights * x).sum(
        axis=2
    ) @ covariates
    information[:, 1:, 1:] = (
        weights.sum(axis=2)[:, None, :] * covariates.T
    ) @ covariates
    return gradient, information
