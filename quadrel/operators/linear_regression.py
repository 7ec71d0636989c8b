"""Per-variant least-squares regression, computed from a single aggregation of the entries.

The covariates are the same for every variant, so they are factored once and projected out of each variant's sums
(Lovell 1963). Missing and filtered calls are mean-imputed, so they are zero after centring and need no rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import dosage
from quadrel.functions.distributions import student_t_p_value
from quadrel.functions.genome import VARIANT_KEY
from quadrel.functions.literals import nested_literal
from quadrel.operators.blocks import (
    VARIANT_KEY_SCHEMA,
    PackedDosages,
    row_blocks,
    unpack,
)
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.moments import Moments, compute_moments

STATISTICS = ["beta", "standard_error", "t_stat", "p_value"]

_RESULT_COLUMNS = ["n", "sum_x", "y_transpose_x", *STATISTICS]

# After projection, a sum of squares below this fraction of its original value is treated as rounding error.
_ZERO_TOLERANCE = 1e-11


def linear_scan(
    matrix: GenotypeMatrix,
    trait: str,
    covariates: Sequence[str] = (),
    intercept_per: str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Regress a trait on each variant's dosage, the covariates and an intercept.

    `trait` and `covariates` are numeric or boolean SQL expressions over the samples. `intercept_per` names a
    categorical column that gets one intercept per level. `within` names a column to stratify by, with a separate scan
    per stratum. Samples with a null in any of these are excluded.

    Returns the variant key, `within`, `n`, `sum_x`, `y_transpose_x` and the `STATISTICS` for dosage. The statistics
    are null if the variant has no calls, the solution is not unique or the residual variance is zero.
    """
    strata = [within] if within else []
    levels = [intercept_per] if intercept_per else []
    n_variables = 1 + len(covariates)
    matrix = matrix.with_saved_samples()
    design = _build_design_matrix(matrix, [trait, *covariates], strata, levels)
    null_models = _fit_null_models(design, n_variables, strata)

    x = F.when(F.isnotnull("raw_0"), dosage())
    is_called = x.isNotNull()
    sums = {"n_x": F.count(x), "x": F.sum(x), "xx": F.sum(x * x)}
    for name in ["raw_0", *(f"var_{i}" for i in range(n_variables))]:
        sums |= {
            f"x_{name}": F.sum(x * F.col(name)),
            f"called_{name}": F.sum(F.when(is_called, F.col(name))),
        }

    if strata or levels:
        group_sums = matrix.summarise_groups(
            sums | {"size": F.max("level_size")}, design, [*strata, *levels]
        )
        models = matrix.variants.select(*VARIANT_KEY, F.inline(null_models))
        sums_df = models.join(
            _sum_over_levels(group_sums, list(sums), strata),
            [*VARIANT_KEY, *strata],
            "left",
        )
    else:
        sums_df = matrix.summarise_variants(sums, design).select(
            *VARIANT_KEY,
            *sums,
            F.lit(0.0).alias("between_levels"),
            F.inline(null_models),
        )
    return _solve(sums_df, n_variables).select(*VARIANT_KEY, *strata, *_RESULT_COLUMNS)


def packed_linear_scan(
    packed: PackedDosages,
    samples: DataFrame,
    trait: str,
    covariates: Sequence[str] = (),
) -> DataFrame:
    """Run `linear_scan` on dosages already packed for PCA. Only variants with calls are included.

    The sums are computed as matrix products over the packed rows, so additional scans avoid rereading the entries.
    """
    values = packed.sample_values(samples, [trait, *covariates])
    is_complete = np.isfinite(values).all(axis=1)
    n_variables = values.shape[1]
    values = values[is_complete]
    model = (
        _fit_null_model(Moments.of(values), values[:, 0].sum(), n_levels=1)
        if len(values)
        else {"n": 0}
    )
    design_broadcast = samples.sparkSession.sparkContext.broadcast(
        (is_complete, values)
    )
    n_samples = packed.n_samples
    names = [
        "n_x",
        "x",
        "xx",
        *(
            f"{prefix}_var_{i}"
            for prefix in ("x", "called")
            for i in range(n_variables)
        ),
    ]

    def compute_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_mask, variables = design_broadcast.value
        for block in row_blocks(batches, cells_per_row=n_samples):
            codes = unpack(block, n_samples)[0][:, sample_mask]
            is_called = (codes > 0).astype(float)
            x = codes - is_called
            columns = [
                is_called.sum(1),
                x.sum(1),
                (x * x).sum(1),
                *(x @ variables).T,
                *(is_called @ variables).T,
            ]
            yield pa.record_batch(
                [*block.select(VARIANT_KEY).columns, *columns], [*VARIANT_KEY, *names]
            )

    sums_df = packed.rows.mapInArrow(
        compute_sums,
        ", ".join([VARIANT_KEY_SCHEMA, *(f"{name} double" for name in names)]),
    )
    sums_df = sums_df.selectExpr(
        "*",
        "x_var_0 AS x_raw_0",
        "called_var_0 AS called_raw_0",
        "0D AS between_levels",
    )
    return _solve(
        sums_df.select("*", F.inline(_model_array([model]))), n_variables
    ).select(*VARIANT_KEY, *_RESULT_COLUMNS)


def sparse_linear_scan(
    matrix: GenotypeMatrix,
    units: DataFrame,
    amounts: DataFrame,
    trait: str,
    covariates: Sequence[str] = (),
) -> DataFrame:
    """Run `linear_scan` with a sparse integer predictor instead of dosage.

    `amounts` has the key columns of `units`, `sample_id` and a positive `amount`; other samples default to 0. Returns
    `units` with `n`, `n_carriers` (the number of fitted samples with an amount) and the `STATISTICS` for `amount`.
    """
    key = amounts.drop("sample_id", "amount").columns
    n_variables = 1 + len(covariates)
    variables = [f"var_{i}" for i in range(n_variables)]
    design = _build_design_matrix(
        matrix.with_saved_samples(), [trait, *covariates], [], []
    ).filter("raw_0 IS NOT NULL")
    moments = compute_moments(design, variables).get(())
    totals = moments.n * moments.means if moments else np.zeros(n_variables)
    model = _fit_null_model(moments, totals[0], n_levels=1) if moments else {"n": 0}
    sums = {"n_carriers": "count(*)", "x": "sum(amount)", "xx": "sum(amount * amount)"}
    sums |= {f"x_{name}": f"sum(amount * {name})" for name in variables}
    carriers = amounts.join(matrix.sample_side(design), "sample_id")
    sums_df = (
        units.join(
            carriers.groupBy(key).agg(
                *(F.expr(f"{sql} AS {name}") for name, sql in sums.items())
            ),
            key,
            "left",
        )
        .fillna(0, list(sums))
        .select("*", F.inline(_model_array([model])))
        .withColumns(
            {f"called_{name}": F.lit(total) for name, total in zip(variables, totals)}
        )
        .selectExpr(
            "*",
            "n AS n_x",
            "x_var_0 AS x_raw_0",
            "called_var_0 AS called_raw_0",
            "0D AS between_levels",
        )
    )
    return _solve(sums_df, n_variables).select(
        *units.columns, "n", "n_carriers", *STATISTICS
    )


def _build_design_matrix(
    matrix: GenotypeMatrix,
    variables: Sequence[str],
    strata: list[str],
    levels: list[str],
) -> DataFrame:
    """Build the design matrix with one row per sample. Incomplete samples have all their values set to null.

    `raw_i` is variable i, with the trait at index 0. `var_i` is `raw_i` centred within the sample's level, if any.
    """
    group_columns = [*strata, *levels]
    indices = range(len(variables))
    exprs = dict(zip(group_columns, group_columns)) | {
        f"raw_{i}": f"double({variable})" for i, variable in enumerate(variables)
    }
    is_complete = " AND ".join(f"{expr} IS NOT NULL" for expr in exprs.values())
    design = matrix.samples.selectExpr(
        "sample_id",
        *(f"if({is_complete}, {expr}, NULL) AS {name}" for name, expr in exprs.items()),
    )
    if not levels:
        return design.selectExpr(
            "*", "bigint(NULL) AS level_size", *(f"raw_{i} AS var_{i}" for i in indices)
        )
    # A variable that is constant within a level must centre to exactly 0, despite any rounding error in its mean.
    level_stats = design.groupBy(group_columns).agg(
        F.expr("count(*) AS level_size"),
        *(F.expr(f"avg(raw_{i}) AS mean_{i}") for i in indices),
        *(F.expr(f"min(raw_{i}) < max(raw_{i}) AS varies_{i}") for i in indices),
    )
    return design.join(
        matrix.sample_side(level_stats), group_columns, "left"
    ).selectExpr(
        *design.columns,
        "level_size",
        *(f"(raw_{i} - mean_{i}) * int(varies_{i}) AS var_{i}" for i in indices),
    )


def _fit_null_models(design: DataFrame, n_variables: int, strata: list[str]) -> Column:
    """Fit the null model (all terms except dosage) for each stratum and return the models as an array literal."""
    variables = [
        *(f"var_{i}" for i in range(n_variables)),
        "raw_0",
        "coalesce(1 / level_size, 0)",
    ]
    models = []
    for key, (n, means, scatter) in compute_moments(
        design.filter("raw_0 IS NOT NULL"), variables, strata
    ).items():
        sum_y, n_levels = n * means[n_variables:]
        model = _fit_null_model(
            Moments(n, means[:n_variables], scatter[:n_variables, :n_variables]),
            sum_y,
            max(1, round(n_levels)),
        )
        models.append(dict(zip(strata, key)) | model)
    strata_ddl = "".join(
        f"{name}: {design.schema[name].dataType.simpleString()}, " for name in strata
    )
    return _model_array(models if models or strata else [{"n": 0}], strata_ddl)


def _model_array(models: list[dict], strata_ddl: str = "") -> Column:
    return nested_literal(
        models,
        f"""array<struct<{strata_ddl}n: bigint, dof: bigint, sum_y: double, total_ss: double, residual_ss: double,
                         whitening: array<array<double>>, projected_y: array<double>>>""",
    )


def _fit_null_model(moments: Moments, sum_y: float, n_levels: int) -> dict:
    """Fit the null model by Cholesky factorisation. A failed fit omits `residual_ss`, so its statistics are null."""
    n, means, scatter = moments
    model = {"n": n, "dof": n - n_levels - len(means), "sum_y": sum_y}
    norms = np.sqrt(np.diag(scatter).clip(0))
    if (
        model["dof"] < 1
        or (norms <= _ZERO_TOLERANCE * np.sqrt(n) * np.abs(means)).any()
    ):
        return model
    if (
        np.linalg.eigvalsh((scatter / np.outer(norms, norms))[1:, 1:])
        <= _ZERO_TOLERANCE
    ).any():
        return model
    whitening = np.linalg.inv(np.linalg.cholesky(scatter[1:, 1:]))
    projected_y = whitening @ scatter[1:, 0]
    return model | {
        "total_ss": scatter[0, 0],
        "residual_ss": scatter[0, 0] - projected_y @ projected_y,
        "whitening": whitening.tolist(),
        "projected_y": projected_y.tolist(),
    }


def _sum_over_levels(
    group_sums: DataFrame, sum_columns: list[str], strata: list[str]
) -> DataFrame:
    """Aggregate the sums across levels and compute the between-level sum of squares of dosage."""
    mean = "sum(x) / sum(n_x)"
    between_ss = f"sum(x / size * x) - 2 * {mean} * sum(x / size * n_x) + pow({mean}, 2) * sum(n_x / size * n_x)"
    return (
        group_sums.filter("n_x > 0")
        .groupBy(*VARIANT_KEY, *strata)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
            F.expr(f"coalesce({between_ss}, 0) AS between_levels"),
        )
    )


def _solve(sums_df: DataFrame, n_variables: int) -> DataFrame:
    """Compute the dosage coefficient and its t-test from each row's sums and null model.

    `x_ss` is the centred sum of squares of dosage and `cov_i` is its centred cross-product with variable i. `own_ss`
    and `own_cov` are `x_ss` and `cov_0` after projecting out the levels and the covariates' orthonormal basis.
    """
    axes = range(n_variables - 1)
    cross_product_exprs = [
        f"x_var_{i} - try_divide(x * called_var_{i}, n_x) AS cov_{i}"
        for i in range(n_variables)
    ]
    projection_exprs = [
        " + ".join(f"whitening[{axis}][{i}] * cov_{i + 1}" for i in range(axis + 1))
        + f" AS along_{axis}"
        for axis in axes
    ]
    adjusted_ss = " - ".join(
        ["x_ss", "between_levels", *(f"pow(along_{axis}, 2)" for axis in axes)]
    )
    adjusted_cov = " - ".join(
        ["cov_0", *(f"along_{axis} * projected_y[{axis}]" for axis in axes)]
    )
    is_full_rank = f"x_ss > 0 AND own_ss > {_ZERO_TOLERANCE} * x_ss"
    has_residual = f"left_ss > {_ZERO_TOLERANCE} * total_ss"
    return (
        sums_df.selectExpr(
            "*",
            "try_divide(x, n_x) AS mean_x",
            "try_divide(n_x * xx - x * x, n_x) AS x_ss",
            *cross_product_exprs,
        )
        .selectExpr("*", *projection_exprs)
        .selectExpr("*", f"{adjusted_ss} AS own_ss", f"{adjusted_cov} AS own_cov")
        .selectExpr(
            "*",
            f"if({is_full_rank}, residual_ss - own_cov * own_cov / own_ss, NULL) AS left_ss",
        )
        .selectExpr(
            "*",
            "try_divide(n * x, n_x) AS sum_x",
            "x_raw_0 + mean_x * (sum_y - called_raw_0) AS y_transpose_x",
            f"if({has_residual}, own_cov / own_ss, NULL) AS beta",
            f"if({has_residual}, sqrt(left_ss / dof / own_ss), NULL) AS standard_error",
        )
        .selectExpr("*", "beta / standard_error AS t_stat")
        .withColumn("p_value", student_t_p_value("t_stat", "dof"))
    )
