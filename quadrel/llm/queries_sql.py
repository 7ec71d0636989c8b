"""DuckDB versions of the corpus queries that can be expressed in SQL. They compare words directly, without an index."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _numbered_words_cte(words_expr: str) -> str:
    return f"""
    split AS (SELECT doc_id, {words_expr} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)"""


SUBSTRING_DEDUP = f"""
WITH {_numbered_words_cte(r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')")},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

BENCHMARK_DECONTAMINATION = f"""
WITH {_numbered_words_cte(_ALPHANUMERIC_WORDS)},
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
phrases AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, words[start + 1:start + width] AS phrase
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS start FROM items WHERE width > 0)
),
runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
prefixes AS (SELECT doc_id, place, run[:width] AS phrase FROM runs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS place FROM prefixes NATURAL JOIN phrases)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
