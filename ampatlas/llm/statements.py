"""Independent reference implementations of the corpus queries in DuckDB SQL, used by the tests to verify results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

JACCARD_CLASSES = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.size >= 80 * (x.size + y.size - shared.size)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# Covers only the licence scan columns that depend solely on licence names.
LICENCE_NAMES = rf"""
WITH texts AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(range(1, len(words) + 1), lambda i: {{
        'place': i - 1,
        'label': CASE WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                      WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
                      WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                      WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit' END
    }}), lambda found: found.label IS NOT NULL) AS base
    FROM texts
)
SELECT doc_id, n_words, len(base) AS n_base, base[1].place AS first_word, base[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(list_transform(base, lambda found: found.label))), ','), '')
           AS base_labels
FROM places
"""

WORDS_WITHOUT_REPEATS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_words, count(gone) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL) AS rest
    FROM words LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

TEXTS_WITHOUT_COMMON_LINES = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5 AND doc_id < max(doc_id) OVER alike AS gone
    FROM keyed WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_BARE_WORDS} AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT item, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1), lambda i: array_to_string(words[i:i + 12], ' '))) AS run
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) widths
),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
