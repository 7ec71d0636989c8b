"""DuckDB reference queries for `exploration`."""

from quadrel.plans.inputs_sql import (
    CONTIG_RANK,
    ENTRIES,
    KEY,
    TRAITS,
    build_frequency_bin_sql,
)

MATRIX_COUNTS = """
    SELECT (SELECT count(*) FROM phenotypes) AS n_phenotype_rows, (SELECT count(*) FROM cohort) AS n_samples,
        (SELECT count(*) FROM variants) AS n_variants, count(gt) AS n_called, count(*) - count(gt) AS n_missing,
        (SELECT count(*) FROM cohort) * (SELECT count(*) FROM variants) - count(*) AS n_filtered
    FROM genotypes"""

MATRIX_KEY_PREVIEW = f"""
    SELECT 'variant' AS axis, row_number() OVER (ORDER BY {CONTIG_RANK}, {KEY})::INT AS place,
        concat_ws(':', {KEY}) AS key_text
    FROM variants QUALIFY place <= 5
    UNION ALL
    SELECT 'sample', row_number() OVER (ORDER BY sample_id)::INT AS place, sample_id FROM cohort QUALIFY place <= 5"""

ANNOTATE_SAMPLES = f"""
    WITH {TRAITS}
    SELECT sample_id,
        CASE (SELECT count(*) FROM (SELECT DISTINCT * FROM phenotypes) p WHERE p.sample_id = traits.sample_id)
            WHEN 0 THEN 'absent' WHEN 1 THEN 'matched' ELSE 'conflict' END AS match_status,
        * EXCLUDE (sample_id)
    FROM traits"""

POPULATION_COUNTS = f"""
    WITH {TRAITS}
    SELECT 'registry' AS scope, super_population, count(*) AS n FROM phenotypes GROUP BY super_population
    UNION ALL SELECT 'cohort', super_population, count(*) FROM traits GROUP BY super_population"""

_STATISTICS = """
    count(x) AS n, count(*) - count(x) AS n_null, avg(x) AS mean, stddev_pop(x) AS stdev,
    min(x) AS minimum, max(x) AS maximum, sum(x)::BIGINT AS total"""

CAFFEINE_STATS = f"""
    WITH {TRAITS}
    SELECT 'registry' AS scope, {_STATISTICS} FROM (SELECT caffeine_consumption AS x FROM phenotypes)
    UNION ALL SELECT 'cohort', {_STATISTICS} FROM (SELECT caffeine_consumption AS x FROM traits)"""

ALLELE_PAIR_COUNTS = """
    SELECT *, row_number() OVER (ORDER BY n DESC, ref_allele, alt_allele) AS place
    FROM (SELECT ref_allele, split_part(alt_alleles, ',', 1) AS alt_allele, count(*) AS n FROM variants GROUP BY ALL)"""

DEPTH_HISTOGRAM = """
    SELECT bin::INT AS bin, nullif(bin, -1)::INT AS bin_start, (nullif(bin, 30) + 1)::INT AS bin_end, count(dp) AS n
    FROM range(-1, 31) bins(bin)
        LEFT JOIN genotypes ON bin = CASE WHEN dp < 0 THEN -1 WHEN dp = 30 THEN 29 WHEN dp > 30 THEN 30 ELSE dp END
    GROUP BY bins.bin"""

CALL_QUALITY_QUANTILES = """
    SELECT sample_id, metric, count(*) AS n,
        quantile_disc(x, 0.05) AS p05, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.95) AS p95
    FROM (SELECT sample_id, unnest(['dp', 'gq']) AS metric, unnest([dp, gq]) AS x FROM genotypes)
    WHERE x IS NOT NULL GROUP BY ALL"""

ENTRIES_TABLE = f"""
    WITH {TRAITS}, {ENTRIES}
    SELECT {KEY}, sample_id, rsid, info.af[1] AS panel_af, genotype_class, dosage, dp, gq,
        super_population, is_female, purple_hair, caffeine_consumption
    FROM entries JOIN variants USING ({KEY}) JOIN traits USING (sample_id)"""

POPULATION_ALLELE_FREQUENCIES = f"""
    WITH {TRAITS}, {ENTRIES}
    SELECT {KEY}, super_population, count(*) AS n_called, sum(len(gt))::BIGINT AS allele_total,
        sum(alt_copies)::BIGINT AS alt_count, alt_count / allele_total AS alt_freq
    FROM entries JOIN traits USING (sample_id) WHERE gt IS NOT NULL GROUP BY {KEY}, super_population"""

AF_BIN_AGREEMENT = f"""
    WITH {ENTRIES}, seen AS (SELECT {KEY}, sum(alt_copies) / sum(len(gt)) AS frequency FROM entries GROUP BY ALL)
    SELECT {build_frequency_bin_sql("info.af[1]")} AS panel_bin, {build_frequency_bin_sql("frequency")} AS cohort_bin,
        count(*) AS n_variants
    FROM variants LEFT JOIN seen USING ({KEY}) GROUP BY ALL"""
