"""Tail probabilities of test statistics. String arguments are column names.

Spark SQL has no special functions, so these call the Commons Math library that ships with Spark.
Tails are computed directly rather than as 1 - CDF, which keeps very small p-values accurate.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300

_COMMONS_MATH_SPECIAL = "org.apache.commons.math3.special"


def student_t_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return F.expr(
        f"""
        CASE WHEN {t} IS NOT NULL AND {dof} > 0 THEN double(reflect(
            '{_COMMONS_MATH_SPECIAL}.Beta', 'regularizedBeta', {dof} / ({dof} + double({t}) * {t}), {dof} / 2D, 0.5D)) END"""
    )


def normal_p_value(z: str) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return F.expr(
        f"CASE WHEN {z} IS NOT NULL THEN double(reflect('{_COMMONS_MATH_SPECIAL}.Erf', 'erfc', abs({z}) / sqrt(2))) END"
    )


def p_value_to_chi_square(p_value: float) -> float:
    """Convert an upper-tail p-value to a chi-square statistic with one degree of freedom."""
    return NormalDist().inv_cdf(max(p_value, MIN_P_VALUE) / 2) ** 2


def neg_log10(p_value: str) -> Column:
    """Return -log10(p) for plotting, clamped to stay finite when the p-value underflows to zero."""
    return F.expr(
        f"abs(log10(if({p_value} < {MIN_P_VALUE}, {MIN_P_VALUE}, {p_value})))"
    )
