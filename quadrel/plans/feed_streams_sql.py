"""DuckDB definitions of the final output tables of the streaming queries in `feed_streams`."""

from quadrel.plans.feed_sql import SLIDING_WINDOW_COUNT
from quadrel.plans.inputs_sql import MENTIONS, POSTS, WINDOWED_MENTIONS

POST_QUALITY_METRICS = f"""
    WITH {POSTS}
    SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_lines,
        count(*) FILTER (raw_line = '') AS n_empty, count(*) FILTER (raw_line != '' AND object IS NULL) AS n_malformed,
        count(object) - count(post_text) AS n_no_text, count(post_text) AS n_passed
    FROM feed GROUP BY ALL"""

FIRST_PERSON_STREAM = (
    f"WITH {MENTIONS} SELECT line_id, post_id, person, person_start FROM named"
)

MENTION_COUNTS_UPSERT = SLIDING_WINDOW_COUNT

MENTION_COUNTS_DEDUPLICATED = f"""
    WITH {MENTIONS},
    firsts AS (
        SELECT line_id FROM texts
        QUALIFY post_id IS NULL OR row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) = 1),
    timed AS (SELECT *, received_at AS moment FROM resolved JOIN firsts USING (line_id)), {WINDOWED_MENTIONS}
    SELECT window_start, window_end, name_canonical, count(*) AS mentions FROM windowed GROUP BY ALL"""
