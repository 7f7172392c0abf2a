"""Brute-force DuckDB reference queries for the corpus reports that have a single exact result."""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

JACCARD_GROUPS = f"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({_ASCII_LOWER}, ''), {_WORD_PATTERN}) AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place = 0 OR place + 4 <= n_words
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id, 2 * overlap = one.size + other.size AS is_same_set
    FROM shared
    JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * overlap >= 85 * (one.size + other.size - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
),
components AS (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id),
sets AS (SELECT doc_id, min(other_id) AS set_id FROM links WHERE is_same_set GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(set_id, doc_id) AS set_id
FROM components LEFT JOIN sizes USING (doc_id) LEFT JOIN sets USING (doc_id)
"""

BENCHMARK_LEAKS = f"""
WITH
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({_ASCII_LOWER}, ''), {_NORMALISED_WORD_PATTERN}) AS words
    FROM documents
),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all(coalesce({_ASCII_LOWER}, ''), {_NORMALISED_WORD_PATTERN}) AS words
    FROM benchmark
),
windows AS (
    SELECT item_id, width, item_place,
        array_to_string(words[item_place + 1 : item_place + width], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
        unnest(range(len(words) - width + 1)) AS places(item_place)
),
passages AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
occurrences AS (
    SELECT doc_id, item_id, place, width, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS run
    FROM (
        SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS passage
        FROM passages JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    )
    JOIN windows USING (width, passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY doc_id
),
runs AS (
    SELECT doc_id, count(*) + max(width) - 1 AS length
    FROM occurrences GROUP BY doc_id, item_id, shift, run
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts
LEFT JOIN hits USING (doc_id)
LEFT JOIN (SELECT doc_id, max(length) AS longest FROM runs GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
    QUALIFY place + 20 <= n_words
),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
