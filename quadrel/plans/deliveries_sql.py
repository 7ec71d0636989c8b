"""DuckDB reference queries for `deliveries`."""

from quadrel.plans.inputs_sql import KEY, VCF_ENTRIES, VCF_RECORDS

VCF_VALIDATION_REPORT = f"""
    WITH {VCF_RECORDS}
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (l.status = 'empty') AS n_empty,
        count(*) FILTER (l.status = 'header') AS n_header, count(*) FILTER (l.status = 'bad_width') AS n_bad_width,
        count(*) FILTER (l.status = 'bad_site') AS n_bad_site,
        count(*) FILTER (l.status = 'sound' AND c.status IS NULL) AS n_superseded, count(c.status) AS n_current
    FROM classified l LEFT JOIN current_records c USING (file_id, line_no) GROUP BY file_id"""

DELIVERY_CONCORDANCE = f"""
    WITH {VCF_ENTRIES},
    pairs AS (SELECT sample_id, g.gt = d.gt AS agrees FROM genotypes g JOIN delivered d USING ({KEY}, sample_id))
    SELECT sample_id, count(agrees) AS n_compared, count(*) FILTER (NOT agrees) AS n_changed,
        avg(agrees::INT) AS concordance
    FROM (SELECT DISTINCT unnest(fields[10:]) AS sample_id FROM split_lines WHERE raw_line LIKE '#CHROM%')
        LEFT JOIN pairs USING (sample_id)
    GROUP BY sample_id"""

MATRIX_MERGE_DELIVERY = f"""
    WITH {VCF_ENTRIES},
    outcomes AS (
        SELECT {KEY}, CASE WHEN c.pos IS NULL THEN 'kept' WHEN v.pos IS NULL THEN 'added' ELSE 'replaced' END AS outcome
        FROM variants v FULL JOIN current_records c USING ({KEY})),
    versions AS (
        SELECT {KEY}, g.gt AS old_gt, d.gt AS new_gt FROM genotypes g FULL JOIN delivered d USING ({KEY}, sample_id))
    SELECT {KEY}, outcome, count(if(outcome = 'kept', old_gt, new_gt)) AS n_called,
        if(outcome = 'replaced', count(old_gt = new_gt), NULL) AS n_compared,
        if(outcome = 'replaced', count(*) FILTER (old_gt != new_gt), NULL) AS n_changed
    FROM outcomes LEFT JOIN versions USING ({KEY}) GROUP BY {KEY}, outcome"""

VCF_EXPORT = rf"""
    WITH cells AS (
        SELECT {KEY}, string_agg(concat_ws(':', coalesce(array_to_string(gt, '/'), './.'),
            coalesce(array_to_string(ad, ','), '.'), coalesce(dp::TEXT, '.'), coalesce(gq::TEXT, '.')
        ), chr(9) ORDER BY sample_id) AS cells
        FROM (FROM variants, cohort) LEFT JOIN genotypes USING ({KEY}, sample_id) GROUP BY ALL)
    SELECT {KEY}, coalesce(rsid, '.') AS id_text,
        CASE WHEN len(filters) = 0 THEN 'PASS' ELSE coalesce(array_to_string(filters, ';'), '.') END AS filter_text,
        coalesce(cells, '') AS cells
    FROM variants LEFT JOIN cells USING ({KEY})
    WHERE NOT regexp_matches(concat(contig, ref_allele, alt_alleles, id_text, filter_text), '[\t\r\n]')
        AND pos BETWEEN 1 AND 999999999999999999 AND contig NOT LIKE '#%'
        AND NOT list_has_any([contig, ref_allele, alt_alleles], ['', '.'])"""
