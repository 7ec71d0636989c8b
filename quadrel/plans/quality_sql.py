"""DuckDB definitions of the queries in `quality`."""

from quadrel.plans.inputs_sql import (
    CLEANED,
    ENTRIES,
    IS_BALANCED,
    SAMPLE_QC_STATUS,
    KEY,
    VARIANT_HWE_TESTS,
    TRAITS,
    build_frequency_bin_sql,
)

_DEPTH_AND_QUALITY = """
    avg(dp) AS dp_mean, stddev_pop(dp) AS dp_stdev, min(dp) AS dp_min, max(dp) AS dp_max,
    avg(gq) AS gq_mean, stddev_pop(gq) AS gq_stdev, min(gq) AS gq_min, max(gq) AS gq_max"""

SAMPLE_QC = f"""
    SELECT sample_id, count(gt) AS n_called, count(pos) - count(gt) AS n_not_called,
        (SELECT count(*) FROM variants) - count(pos) AS n_filtered,
        count(gt) / nullif((SELECT count(*) FROM variants), 0) AS call_rate, {_DEPTH_AND_QUALITY}
    FROM cohort LEFT JOIN genotypes USING (sample_id) GROUP BY sample_id"""

VARIANT_QC = f"""
    WITH {ENTRIES}
    SELECT {KEY}, count(gt) AS n_called, count(sample_id) - count(gt) AS n_not_called,
        (SELECT count(*) FROM cohort) - count(sample_id) AS n_filtered,
        count(gt) / nullif((SELECT count(*) FROM cohort), 0) AS call_rate,
        count(*) FILTER (genotype_class = 'het') AS n_het, count(*) FILTER (dosage > 0) AS n_non_ref,
        {_DEPTH_AND_QUALITY}
    FROM variants LEFT JOIN entries USING ({KEY}) GROUP BY {KEY}"""

SAMPLE_ALLELE_QC = f"""
    WITH {ENTRIES},
    copies AS (
        SELECT *, string_split(alt_alleles, ',')[allele_no] AS allele,
            count(*) OVER (PARTITION BY {KEY}, allele_no) AS in_cohort
        FROM (SELECT *, unnest(gt) AS allele_no FROM genotypes) WHERE allele_no > 0),
    kinds AS (
        SELECT sample_id,
            count(*) FILTER (allele SIMILAR TO '[ACGT]' AND ref_allele SIMILAR TO '[ACGT]' AND allele != ref_allele)
                AS n_snp,
            count(*) FILTER (length(allele) > length(ref_allele) AND starts_with(allele, ref_allele)) AS n_insertion,
            count(*) FILTER (length(allele) < length(ref_allele) AND starts_with(ref_allele, allele)) AS n_deletion,
            count(*) FILTER (list_sort([ref_allele, allele]) IN (['A', 'G'], ['C', 'T'])) AS n_transition,
            n_snp - n_transition AS n_transversion, count(*) FILTER (in_cohort = 1) AS n_singleton
        FROM cohort LEFT JOIN copies USING (sample_id) GROUP BY sample_id),
    classes AS (
        SELECT sample_id, count(*) FILTER (genotype_class = 'hom_ref') AS n_hom_ref,
            count(*) FILTER (genotype_class = 'het') AS n_het,
            count(*) FILTER (genotype_class = 'hom_var') AS n_hom_var, n_het + n_hom_var AS n_non_ref
        FROM cohort LEFT JOIN entries USING (sample_id) GROUP BY sample_id)
    SELECT *, n_transition / nullif(n_transversion, 0) AS r_ti_tv, n_het / nullif(n_hom_var, 0) AS r_het_hom_var,
        n_insertion / nullif(n_deletion, 0) AS r_insertion_deletion
    FROM classes JOIN kinds USING (sample_id)"""

# Bounds are scaled by 100 so that bin edges can be compared using integer arithmetic.
SAMPLE_QC_HISTOGRAMS = """
    WITH measures AS (
        SELECT unnest(['call_rate', 'gq_mean']) AS metric, unnest([count(gt), sum(gq)]) AS numerator,
            unnest([(SELECT count(*) FROM variants), count(gq)]) AS denominator
        FROM cohort LEFT JOIN genotypes USING (sample_id) GROUP BY sample_id),
    limits(metric, low, high) AS (VALUES ('call_rate', 88, 100), ('gq_mean', 1000, 7000)),
    placed AS (
        SELECT metric, numerator,
            CASE WHEN 100 * numerator < low * denominator THEN -1 WHEN 100 * numerator > high * denominator THEN 50
                 ELSE least(49, 50 * (100 * numerator - low * denominator) // ((high - low) * denominator)) END AS bin
        FROM measures JOIN limits USING (metric) WHERE denominator > 0)
    SELECT metric, bin::INT AS bin, (low + (high - low) * nullif(bin, -1) / 50) / 100 AS bin_start,
        (low + (high - low) * (nullif(bin, 50) + 1) / 50) / 100 AS bin_end, count(numerator) AS n
    FROM (SELECT *, unnest(range(-1, 51)) AS bin FROM limits) LEFT JOIN placed USING (metric, bin) GROUP BY ALL"""

SAMPLE_SEX_CHECK = f"""
    WITH {TRAITS}, {ENTRIES},
    shares AS (
        SELECT sample_id, is_female, count(gt) FILTER (contig = 'X') AS n_x_calls,
            avg((genotype_class = 'het')::INT) FILTER (contig = 'X') AS on_x,
            avg((genotype_class = 'het')::INT) FILTER (contig SIMILAR TO '[1-9]|1[0-9]|2[0-2]') AS on_autosomes
        FROM traits LEFT JOIN entries USING (sample_id) GROUP BY ALL)
    SELECT sample_id, n_x_calls, if(n_x_calls >= 20, on_x / nullif(on_autosomes, 0), NULL) AS het_ratio,
        het_ratio > 0.25 - 1e-12 AS inferred_female, is_female, inferred_female != is_female AS mismatch
    FROM shares"""

ALLELE_FREQUENCIES = f"""
    WITH alleles AS (
        SELECT {KEY}, unnest(range(len(texts)))::INT AS allele_no, unnest(texts) AS allele
        FROM (SELECT *, [ref_allele] || string_split(alt_alleles, ',') AS texts FROM variants))
    SELECT {KEY}, allele_no, allele,
        count(*) FILTER (gt[1] = allele_no) + count(*) FILTER (gt[2] = allele_no) AS allele_count,
        coalesce(sum(len(gt)), 0)::BIGINT AS allele_total, allele_count / nullif(allele_total, 0) AS allele_freq,
        count(*) FILTER (gt = [allele_no, allele_no]) AS homozygote_count
    FROM alleles LEFT JOIN genotypes USING ({KEY}) GROUP BY {KEY}, allele_no, allele"""

_ALL_CALLS_TESTED = f"{ENTRIES}, calls AS (SELECT * FROM entries), {VARIANT_HWE_TESTS}"

HWE_TEST = f"""
    WITH {_ALL_CALLS_TESTED}
    SELECT {KEY}, n_hom_ref, n_het, n_hom_var, het_freq_hwe, p_value_hwe FROM tested_variants"""

FILTER_SAMPLES = f"""
    WITH {SAMPLE_QC_STATUS}
    SELECT sample_id, dp_mean, call_rate, kept, if(kept, n_entries, 0) AS n_entries_after FROM judged_samples"""

FILTER_ENTRIES = f"""
    WITH {ENTRIES} SELECT {KEY}, sample_id, genotype_class, dosage, balance FROM entries WHERE {IS_BALANCED}"""

UNBALANCED_FRACTION = f"""
    WITH {ENTRIES}, {SAMPLE_QC_STATUS},
    verdicts AS (
        SELECT if(list_sum(ad) = 0, false, {IS_BALANCED}) AS passed
        FROM entries JOIN judged_samples USING (sample_id) WHERE kept)
    SELECT count(*) AS n_entries, count(*) FILTER (passed) AS n_passed, count(*) FILTER (NOT passed) AS n_failed,
        count(*) FILTER (passed IS NULL) AS n_unknown, n_failed / nullif(n_entries, 0) AS fraction_failed,
        (n_failed + n_unknown) / nullif(n_entries, 0) AS fraction_removed
    FROM verdicts"""

FILTER_VARIANTS = f"""
    WITH {_ALL_CALLS_TESTED}
    SELECT {KEY}, alt_freq,
        CASE WHEN alt_freq IS NULL OR alt_freq <= 0.01 THEN 'rare' WHEN p_value_hwe IS NULL THEN 'untestable'
             WHEN p_value_hwe <= 1e-6 THEN 'disequilibrium' ELSE 'kept' END AS verdict,
        if(verdict = 'kept', n_entries, 0) AS n_entries_after
    FROM tested_variants"""

MATRIX_QUALITY_CONTROL = f"""
    WITH {CLEANED}
    SELECT {KEY}, (SELECT count(*) FROM kept_samples) AS n_samples, n_called, alt_freq, p_value_hwe
    FROM kept_variants"""

HET_BY_POPULATION = f"""
    WITH {CLEANED}
    SELECT super_population, contig, count(*) FILTER (genotype_class = 'het') AS n_het FROM kept_calls GROUP BY ALL"""

QUALITY_BY_AF_BIN = f"""
    WITH {CLEANED}
    SELECT {build_frequency_bin_sql("info.af[1]")} AS af_bin, purple_hair, count(*) AS n_entries,
        avg(gq) AS mean_gq, avg(dp) AS mean_dp
    FROM kept_calls JOIN variants USING ({KEY}) GROUP BY ALL"""
