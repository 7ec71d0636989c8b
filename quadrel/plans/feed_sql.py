"""DuckDB definitions of the queries in `feed`."""

from quadrel.plans.inputs_sql import MENTIONS, WINDOWED_MENTIONS

SLIDING_WINDOW_COUNT = f"""
    WITH {MENTIONS}, timed AS (SELECT *, received_at AS moment FROM resolved), {WINDOWED_MENTIONS}
    SELECT window_start, window_end, name_canonical, count(*) AS mentions FROM windowed GROUP BY ALL"""

WINDOW_TOP_PLAYERS = f"""
    SELECT window_start, window_end,
        row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, name_canonical NULLS LAST)::INT AS place,
        name_canonical, mentions, mentions / sum(mentions) OVER (PARTITION BY window_start) AS mention_share
    FROM ({SLIDING_WINDOW_COUNT}) QUALIFY place <= 3"""

MENTION_SURGES = f"""
    WITH {MENTIONS},
    minutes AS (
        SELECT date_trunc('minute', received_at) AS minute_start, name_canonical, count(*) AS mentions
        FROM resolved GROUP BY ALL),
    up AS (SELECT DISTINCT date_trunc('minute', received_at) AS up_minute FROM feed),
    compared AS (
        SELECT this.*, avg(coalesce(earlier.mentions, 0)) AS expected
        FROM minutes this JOIN up ON date_diff('minute', up_minute, this.minute_start) BETWEEN 1 AND 30
        LEFT JOIN minutes earlier
            ON earlier.minute_start = up_minute AND this.name_canonical IS NOT DISTINCT FROM earlier.name_canonical
        GROUP BY ALL HAVING count(*) >= 10)
    SELECT *, (mentions - expected) / sqrt(expected + 1) AS score FROM compared WHERE score >= 4"""

MENTION_FUNNEL = f"""
    WITH {MENTIONS},
    stages AS (
        SELECT list_distinct(texts.object ->> '$.matching_rules[*].tag') AS tags, person,
            (SELECT count(*) FROM roster WHERE name_alias = person) AS n
        FROM texts LEFT JOIN named USING (line_id))
    SELECT tag, count(*) AS n_posts, count(person) AS n_with_person, count(*) FILTER (n > 0) AS n_with_player,
        sum(n)::BIGINT AS n_mentions
    FROM (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM stages) GROUP BY tag"""

UNMATCHED_PERSONS = f"""
    WITH {MENTIONS}
    SELECT person, count(*) AS n_posts,
        count(*) FILTER (EXISTS (
            SELECT * FROM roster
            WHERE name_alias != '' AND contains(substring(post_text, person_start + length(person)), name_alias)
        )) AS n_hiding,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM named ANTI JOIN roster ON person = name_alias GROUP BY person"""
