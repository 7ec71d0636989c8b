"""DuckDB reference queries for `association`. They fit each regression directly on a dense, mean-imputed matrix."""

from quadrel.plans.inputs_sql import CLEANED, CONTIG_RANK, ENTRIES, KEY, TRAITS


def _build_incomplete_beta_sql(x: str, a: str, b: str) -> str:
    """Build SQL for the regularised incomplete beta function, summing its power series until terms are negligible."""
    return f"""list_sum(list_transform(range(60 - (40 / ln({x}))::INT), lambda i: exp(
        lgamma({a} + {b} + i) - lgamma({a} + 1 + i) - lgamma({b}) + ({a} + i) * ln({x}) + {b} * ln(1 - {x}))))"""


def _build_scan_sql(
    variants: str,
    calls: str,
    samples: str,
    stratum: str = "0",
    level: str = "0",
    covariate: str = "",
) -> str:
    """Build the `scan` CTEs: regress trait on dosage per stratum, with per-level intercepts and up to one covariate."""
    x, y = (
        ("x - z * regr_slope(x, z) OVER fit", "y - z * regr_slope(y, z) OVER fit")
        if covariate
        else "xy"
    )
    return f"""
    design AS (
        SELECT sample_id, caffeine_consumption AS trait, {stratum} AS stratum, {level} AS level,
            ({covariate or 0})::INT AS covariate
        FROM {samples}),
    grid AS (SELECT {KEY}, unnest((SELECT list(sample_id) FROM design WHERE COLUMNS(*) IS NOT NULL)) AS sample_id
             FROM {variants}),
    filled AS (
        SELECT {KEY}, design.*, coalesce(dosage, avg(dosage) OVER (PARTITION BY {KEY}, stratum)) AS dosage
        FROM grid JOIN design USING (sample_id) LEFT JOIN {calls} USING ({KEY}, sample_id)),
    centred AS (
        SELECT *, dosage - avg(dosage) OVER cell AS x, trait - avg(trait) OVER cell AS y,
            covariate - avg(covariate) OVER cell AS z
        FROM filled WINDOW cell AS (PARTITION BY {KEY}, stratum, level)),
    adjusted AS (SELECT * REPLACE ({x} AS x, {y} AS y) FROM centred WINDOW fit AS (PARTITION BY {KEY}, stratum)),
    sums AS (
        SELECT {KEY}, stratum, count(*) AS n, sum(dosage) AS sum_x, sum(dosage * trait) AS y_transpose_x,
            n - count(DISTINCT level) - {2 if covariate else 1} AS dof, sum(x * x) AS xx, sum(x * y) AS xy,
            sum(y * y) - xy * xy / xx AS rss, dof > 0 AND xx > 1e-9 AND isfinite(rss) AND rss > 1e-9 AS fits
        FROM adjusted GROUP BY {KEY}, stratum),
    estimates AS (
        SELECT *, CASE WHEN fits THEN xy / xx END AS beta,
            CASE WHEN fits THEN sqrt(rss / dof / xx) END AS standard_error,
            beta / standard_error AS t_stat, t_stat ^ 2 / (dof + t_stat ^ 2) AS explained
        FROM sums),
    scan AS (
        SELECT *, CASE WHEN abs(t_stat) < 1e-12 THEN 1
                       WHEN abs(t_stat) < 2 THEN 1 - {_build_incomplete_beta_sql("explained", "0.5", "(dof / 2)")}
                       WHEN fits THEN {_build_incomplete_beta_sql("(1 - explained)", "(dof / 2)", "0.5")} END AS p_value
        FROM estimates)"""


_UNADJUSTED = (
    f"{CLEANED}, {_build_scan_sql('kept_variants', 'kept_calls', 'kept_samples')}"
)
_WITH_COVARIATES = f"""
    {TRAITS}, {ENTRIES}, {_build_scan_sql("variants", "entries", "traits", level="super_population", covariate="is_female")}"""

ASSOCIATION_SCAN_UNADJUSTED = f"""
    WITH {_UNADJUSTED}
    SELECT {KEY}, coalesce(scan.n, 0) AS n, sum_x, y_transpose_x, beta, standard_error, t_stat, p_value
    FROM kept_variants LEFT JOIN scan USING ({KEY})"""

ASSOCIATION_SCAN_COVARIATES = f"""
    WITH {_WITH_COVARIATES}
    SELECT {KEY}, coalesce(n, 0) AS n, beta, standard_error, t_stat, p_value
    FROM variants LEFT JOIN scan USING ({KEY})"""

ASSOCIATION_BY_POPULATION = f"""
    WITH {TRAITS}, {ENTRIES}, {_build_scan_sql("variants", "entries", "traits", stratum="super_population")}
    SELECT {KEY}, stratum AS super_population, n, beta, standard_error, p_value FROM scan"""

MANHATTAN_POINTS = f"""
    WITH {_UNADJUSTED},
    contigs AS (
        SELECT contig, sum(max(pos)) OVER (ORDER BY {CONTIG_RANK}, contig) - max(pos) AS earlier
        FROM variants GROUP BY contig)
    SELECT {KEY}, (pos + earlier)::BIGINT AS genome_pos, -log10(greatest(p_value, 1e-300)) AS neg_log10_p,
        p_value < 5e-8 AS significant
    FROM scan JOIN contigs USING (contig) WHERE p_value IS NOT NULL"""

QQ_POINTS = f"""
    WITH {_UNADJUSTED}
    SELECT row_number() OVER (ORDER BY p_value) AS place, -log10(greatest(p_value, 1e-300)) AS observed,
        -log10(place / (count(*) OVER () + 1)) AS expected
    FROM scan WHERE p_value IS NOT NULL"""

ASSOCIATION_DISCOVERIES = f"""
    WITH {_WITH_COVARIATES},
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS m
        FROM scan WHERE p_value IS NOT NULL)
    SELECT {KEY}, p_value, least(1, m * p_value) AS p_bonferroni,
        min(p_value * m / place) OVER (ORDER BY place DESC) AS q_value, q_value <= 0.05 AS discovery
    FROM ranked"""
