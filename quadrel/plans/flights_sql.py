"""DuckDB definitions of the queries in `flights`."""

from quadrel.plans.inputs_sql import DECIMAL_PATTERN, FLIGHT_RECORDS

ON_ROUTE = "(origin = 'ATL' AND destination = 'IAD')"

FLIGHT_CSV_TYPE_INFERENCE = f"""
    WITH {FLIGHT_RECORDS},
    headers AS (
        SELECT file_id, unnest(string_split(raw_line, ',')) AS column_name, unnest(range(1, 6)) AS place
        FROM flight_lines WHERE line_no = 1),
    cells AS (
        SELECT *, nullif(fields[place], '') AS text, regexp_full_match(text, '-?[0-9]+') AS is_integer
        FROM headers LEFT JOIN flight_records USING (file_id))
    SELECT file_id, column_name,
        CASE WHEN count(text) = 0 THEN 'string'
             WHEN count(text) = count(try_cast(text AS INT)) FILTER (is_integer) THEN 'int'
             WHEN count(text) = count(try_cast(text AS BIGINT)) FILTER (is_integer) THEN 'bigint'
             WHEN bool_and(regexp_full_match(text, {DECIMAL_PATTERN})) THEN 'double' ELSE 'string' END AS inferred_type,
        count(text) AS n_values, count(line_no) - count(text) AS n_nulls
    FROM cells GROUP BY ALL"""

FLIGHT_STRICT_LOAD = f"""
    WITH {FLIGHT_RECORDS}
    SELECT file_id, count(line_no) AS n_records, count(*) FILTER (NOT is_sound) AS n_bad,
        min(line_no) FILTER (NOT is_sound) AS first_bad_line, n_bad = 0 AS accepted,
        if(accepted, n_records, 0) AS rows_loaded
    FROM (SELECT DISTINCT file_id FROM flight_lines) LEFT JOIN flight_records USING (file_id) GROUP BY file_id"""

FLIGHT_STREAM_LOAD = f"WITH {FLIGHT_RECORDS} SELECT * FROM sound_flights"

DELETE_REWRITE = f"SELECT * EXCLUDE (file_id) FROM flights WHERE NOT {ON_ROUTE}"

SCAN_LIVE_AFTER_APPEND = f"""
    WITH {FLIGHT_RECORDS}
    SELECT origin, destination, count(*) AS n_flights, sum(delay)::BIGINT AS total_delay, max(delay) AS max_delay
    FROM ({DELETE_REWRITE} UNION ALL SELECT * FROM sound_flights) WHERE delay <= 300 GROUP BY ALL"""

PURGE_MARKED_ROWS = f"""
    SELECT file_id, count(*) AS rows_before, count(*) FILTER ({ON_ROUTE} OR delay > 300) AS marks_before,
        100 * marks_before >= rows_before AS purged, rows_before - if(purged, marks_before, 0) AS rows_stored_after,
        if(purged, 0, marks_before) AS marks_after
    FROM flights GROUP BY file_id"""

DELETE_COST_BY_ROUTE = """
    SELECT origin, destination, sum(n)::BIGINT AS n_marks, count(*) AS n_files,
        sum(file_rows - n)::BIGINT AS rows_copied, rows_copied / n_marks AS copies_per_mark
    FROM (SELECT origin, destination, count(*) AS n, sum(count(*)) OVER (PARTITION BY file_id) AS file_rows
          FROM flights GROUP BY origin, destination, file_id)
    GROUP BY origin, destination"""
