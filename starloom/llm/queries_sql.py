"""Brute-force DuckDB SQL reference implementations of two of the jobs in ``queries``."""

DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 1),
        lambda i: {'place': i, 'run': array_to_string(words[i:i + 2], ' ')}), recursive := true)
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, source, line, trim(regexp_replace(
        regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ') AS form
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
),
judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, form) AS users,
           least(0.002 * count(DISTINCT doc_id) OVER (PARTITION BY source), 20) AS by_chance,
           form != '' AND users > 4 AND (length(form) >= 10 OR users > by_chance) AS common
    FROM lines
),
by_line AS (
    SELECT doc_id,
           count(*) FILTER (form != '') - count(DISTINCT line) FILTER (form != '') AS n_dup_lines,
           count(*) FILTER (common) AS n_removed_lines,
           coalesce(sum(length(line) + 1) FILTER (NOT common) - 1, 0)::BIGINT AS n_clean_chars
    FROM judged_lines
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_clean_chars >= length(body) AS kept,
       n_removed_lines, n_clean_chars
FROM texts JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""
