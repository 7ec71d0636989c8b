"""DuckDB common table expressions (CTEs) shared by the SQL definitions. They favour readability over performance."""

KEY = "contig, pos, ref_allele, alt_alleles"

CONTIG_RANK = """
    CASE WHEN regexp_full_match(contig, '[1-9]|1[0-9]|2[0-2]') THEN contig::INT
         ELSE coalesce(22 + list_position(['X', 'Y', 'MT'], contig), 26) END"""

TRAITS = """
    traits AS (
        SELECT * FROM cohort LEFT JOIN (
            SELECT * FROM (SELECT DISTINCT * FROM phenotypes) QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
        ) USING (sample_id))"""

ENTRIES = """
    entries AS (
        SELECT *,
            CASE WHEN list_max(gt) = 0 THEN 'hom_ref' WHEN list_min(gt) < list_max(gt) THEN 'het'
                 WHEN gt IS NOT NULL THEN 'hom_var' END AS genotype_class,
            len(list_filter(gt, lambda allele: allele > 0))::INT AS dosage,
            len(list_filter(gt, lambda allele: allele = 1)) AS alt_copies,
            ad[2] / nullif(list_sum(ad), 0) AS balance
        FROM genotypes)"""

IS_BALANCED = """
    CASE genotype_class WHEN 'hom_ref' THEN balance <= 0.1 WHEN 'het' THEN balance BETWEEN 0.25 AND 0.75
                        WHEN 'hom_var' THEN balance >= 0.9 END"""

SAMPLE_QC_STATUS = """
    judged_samples AS (
        SELECT *, coalesce(dp_mean >= 4 AND call_rate >= 0.97, false) AS kept FROM (
            SELECT sample_id, avg(dp) AS dp_mean, count(pos) AS n_entries,
                count(gt) / nullif((SELECT count(*) FROM variants), 0) AS call_rate
            FROM cohort LEFT JOIN genotypes USING (sample_id) GROUP BY sample_id))"""

# Requires a `calls` CTE containing the entries to use in the Hardy-Weinberg tests.
VARIANT_HWE_TESTS = f"""
    tallies AS (
        SELECT {KEY}, count(sample_id) AS n_entries, count(gt) AS n_called, sum(alt_copies) / sum(len(gt)) AS alt_freq,
            count(*) FILTER (len(gt) = 2 AND genotype_class = 'hom_ref') AS n_hom_ref,
            count(*) FILTER (len(gt) = 2 AND genotype_class = 'het') AS n_het,
            count(*) FILTER (len(gt) = 2 AND genotype_class = 'hom_var') AS n_hom_var,
            n_hom_ref + n_het + n_hom_var AS n, n_het + 2 * least(n_hom_ref, n_hom_var) AS m
        FROM variants LEFT JOIN calls USING ({KEY}) GROUP BY {KEY}),
    outcomes AS (
        SELECT *, h * ln(2) - lgamma(h + 1) - lgamma((m - h) / 2 + 1) - lgamma(n - h - (m - h) / 2 + 1) AS log_weight
        FROM (SELECT *, unnest(range(m % 2, m + 1, 2)) AS h FROM tallies WHERE n > 0 AND alt_alleles NOT LIKE '%,%')),
    weighed AS (
        SELECT *, exp(log_weight - max(log_weight) OVER variant) AS weight,
            log_weight - max(log_weight) FILTER (h = n_het) OVER variant AS excess
        FROM outcomes WINDOW variant AS (PARTITION BY {KEY})),
    tested_variants AS (
        SELECT * FROM tallies LEFT JOIN (
            SELECT {KEY}, any_value(m * (2 * n - m) / (n * (2 * n - 1))) AS het_freq_hwe,
                sum(CASE WHEN excess < -1e-9 THEN weight WHEN excess < 1e-9 THEN weight / 2 END) / sum(weight)
                    AS p_value_hwe
            FROM weighed GROUP BY {KEY}
        ) USING ({KEY}))"""

CLEANED = f"""
    {TRAITS}, {ENTRIES}, {SAMPLE_QC_STATUS},
    kept_samples AS (SELECT traits.* FROM traits JOIN judged_samples USING (sample_id) WHERE kept),
    calls AS (SELECT * FROM entries JOIN kept_samples USING (sample_id) WHERE {IS_BALANCED}),
    {VARIANT_HWE_TESTS},
    kept_variants AS (SELECT * FROM tested_variants WHERE alt_freq > 0.01 AND p_value_hwe > 1e-6),
    kept_calls AS (SELECT * FROM calls SEMI JOIN kept_variants USING ({KEY}))"""

VCF_RECORDS = f"""
    split_lines AS (SELECT *, string_split(raw_line, chr(9)) AS fields FROM vcf_lines),
    classified AS (
        SELECT l.*, h.fields AS names, l.fields[1] AS contig, l.fields[4] AS ref_allele, l.fields[5] AS alt_alleles,
            CASE WHEN regexp_full_match(l.fields[2], '[0-9]{{1,18}}') THEN l.fields[2]::BIGINT END AS pos,
            CASE WHEN l.raw_line = '' THEN 'empty' WHEN l.raw_line LIKE '#%' THEN 'header'
                 WHEN len(l.fields) != len(names) THEN 'bad_width'
                 WHEN coalesce(pos, 0) = 0 OR list_has_any([contig, ref_allele, alt_alleles], ['', '.']) THEN 'bad_site'
                 ELSE 'sound' END AS status
        FROM split_lines l JOIN split_lines h ON l.file_id = h.file_id AND h.raw_line LIKE '#CHROM%'),
    current_records AS (
        SELECT * FROM classified WHERE status = 'sound'
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_id DESC, line_no DESC) = 1)"""

VCF_ENTRIES = f"""
    {VCF_RECORDS},
    cells AS (
        SELECT {KEY}, file_id, string_split(fields[9], ':') AS format, unnest(names[10:]) AS sample_id,
            string_split(unnest(fields[10:]), ':') AS cell
        FROM current_records),
    cell_texts AS (
        SELECT *, cell[list_position(format, 'GT')] AS gt_text, cell[list_position(format, 'AD')] AS ad_text,
            cell[list_position(format, 'DP')] AS dp_text, cell[list_position(format, 'GQ')] AS gq_text,
            list_sort(try_cast(regexp_split_to_array(gt_text, '[/|]') AS DOUBLE[])) AS numbers
        FROM cells),
    delivered AS (
        SELECT {KEY}, file_id, sample_id,
            CASE WHEN regexp_full_match(gt_text, '[0-9]+([/|][0-9]+)?')
                      AND list_max(numbers) <= len(string_split(alt_alleles, ',')) THEN numbers::INT[] END AS gt,
            CASE WHEN regexp_full_match(ad_text, '[0-9]{{1,9}}(,[0-9]{{1,9}})*') THEN ad_text END AS ad,
            CASE WHEN regexp_full_match(dp_text, '[0-9]{{1,9}}') THEN dp_text::INT END AS dp,
            CASE WHEN regexp_full_match(gq_text, '[0-9]{{1,9}}') THEN gq_text::INT END AS gq
        FROM cell_texts)"""

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

POSTS = r"""
    feed AS (
        SELECT line_id, raw_line, make_timestamp(epoch_us(posts.received_at)) AS received_at,
            CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS object,
            object ->> '$.data.id' AS post_id, object ->> '$.data.text' AS post_text,
            object ->> '$.data.author_id' AS author_id, object ->> '$.data.created_at' AS written,
            CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
                 THEN try_strptime(written, '%Y-%m-%dT%H:%M:%S.%gZ') END AS created_at
        FROM posts),
    texts AS (SELECT * FROM feed WHERE post_text IS NOT NULL)"""

MENTIONS = f"""
    {POSTS},
    named AS (
        SELECT *, instr(post_text, person)::INT AS person_start
        FROM texts JOIN person_names ON person != '' AND contains(post_text, person)
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY person_start, length(person) DESC) = 1),
    resolved AS (SELECT * FROM named JOIN roster ON person = name_alias)"""

# Requires a `timed` CTE containing the mentions to count, with their timestamp in `moment`.
WINDOWED_MENTIONS = """
    windowed AS (
        SELECT * FROM (
            SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
            FROM (SELECT *, time_bucket(INTERVAL 2 MINUTE, moment) - to_minutes(unnest([0, 2, 4])) AS window_start
                  FROM timed)
        ) WHERE moment < window_end)"""

FLIGHT_RECORDS = """
    flight_records AS (
        SELECT *, string_split(raw_line, ',') AS fields, try_cast(fields[1] AS INT) AS flight_date,
            try_cast(fields[2] AS INT) AS delay, try_cast(fields[3] AS INT) AS distance,
            regexp_full_match(raw_line, '(-?[0-9]+,){3}[^,]+,[^,]+')
                AND flight_date IS NOT NULL AND delay IS NOT NULL AND distance IS NOT NULL AS is_sound
        FROM flight_lines WHERE line_no > 1 AND raw_line != ''),
    sound_flights AS (
        SELECT flight_date, delay, distance, fields[4] AS origin, fields[5] AS destination
        FROM flight_records WHERE is_sound)"""


def build_frequency_bin_sql(frequency: str) -> str:
    return f"""CASE WHEN {frequency} < 0.01 THEN '< 1%' WHEN {frequency} < 0.05 THEN '1%-5%'
                    WHEN {frequency} >= 0.05 THEN '>5%' END"""
