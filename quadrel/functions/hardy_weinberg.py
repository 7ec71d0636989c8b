"""Hardy-Weinberg equilibrium statistics from diploid genotype counts. String arguments are column names."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TIE_TOLERANCE = 1e-9
_OUTCOMES_PER_STEP = 64


def expected_het_frequency(hom_ref: str, het: str, hom_var: str) -> Column:
    """Return the expected heterozygote frequency under equilibrium, or null if there are no calls."""
    n = f"double({hom_ref} + {het} + {hom_var})"
    return F.expr(
        f"try_divide((2D * {hom_ref} + {het}) * (2D * {hom_var} + {het}), {n} * (2 * {n} - 1))"
    )


def hardy_weinberg_p_value(hom_ref: str, het: str, hom_var: str) -> Column:
    """Return the exact two-sided mid-p value (Wigginton 2005; Graffelman and Moreno 2013), or null without calls.

    The test sums over all possible outcomes. Spark would run that loop in interpreted mode, which costs more than
    reading the variant's calls, so it runs in NumPy through an Arrow UDF instead.
    """
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    mid_p_udf = F.arrow_udf(_mid_p_values, DoubleType()).asNondeterministic()
    return mid_p_udf(
        *(
            F.expr(f"double(coalesce({count_col}, 0))")
            for count_col in (hom_ref, het, hom_var)
        )
    )


def _mid_p_values(hom_ref: pa.Array, het: pa.Array, hom_var: pa.Array) -> pa.Array:
    """Compute mid-p values for a batch of genotype counts.

    With allele counts fixed, adjacent outcomes differ by swapping one homozygote of each kind for two heterozygotes.
    Weights are probabilities relative to the observed outcome, so less likely outcomes have a weight below 1, and a
    total that overflows gives the correct limit of 0.
    """
    counts = np.array([hom_ref, het, hom_var])
    upper_tail, upper_total = _sum_outcome_weights(counts, _more_hets_ratio)
    lower_tail, lower_total = _sum_outcome_weights(counts, _fewer_hets_ratio)
    return pa.array(
        (0.5 + upper_tail + lower_tail) / (1 + upper_total + lower_total),
        mask=counts.sum(axis=0) == 0,
    )


def _more_hets_ratio(
    hom_ref: np.ndarray, het: np.ndarray, hom_var: np.ndarray, trade: np.ndarray
) -> np.ndarray:
    return (
        4
        * (hom_ref - trade).clip(0)
        * (hom_var - trade).clip(0)
        / ((het + 2 * trade + 1) * (het + 2 * trade + 2))
    )


def _fewer_hets_ratio(
    hom_ref: np.ndarray, het: np.ndarray, hom_var: np.ndarray, trade: np.ndarray
) -> np.ndarray:
    return (
        (het - 2 * trade)
        * (het - 2 * trade - 1).clip(0)
        / (4 * (hom_ref + trade + 1) * (hom_var + trade + 1))
    )


def _sum_outcome_weights(counts: np.ndarray, ratio_fn) -> tuple[np.ndarray, np.ndarray]:
    """Return the tail and total weights on one side of the observed outcome, using the recurrence in `ratio_fn`.

    Iteration stops for a variant once its weight overflows or reaches 0 (past its last outcome or by underflow).
    """
    tail, total = np.zeros((2, counts.shape[1]))
    active = np.arange(counts.shape[1])
    weight = np.ones(counts.shape[1])
    offsets = np.arange(_OUTCOMES_PER_STEP)
    with np.errstate(over="ignore", invalid="ignore"):
        while len(active):
            weights = weight[:, None] * ratio_fn(
                *counts[:, active, None], offsets
            ).cumprod(axis=1)
            tail[active] += weights.sum(axis=1, where=weights < 1 - _TIE_TOLERANCE)
            tail[active] += (
                weights.sum(axis=1, where=abs(weights - 1) <= _TIE_TOLERANCE) / 2
            )
            total[active] += np.nansum(weights, axis=1)
            unfinished = (weights[:, -1] > 0) & np.isfinite(total[active])
            active, weight, offsets = (
                active[unfinished],
                weights[unfinished, -1],
                offsets + _OUTCOMES_PER_STEP,
            )
    return tail, total
