"""DuckDB reference SQL for a subset of the ``queries``."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (SELECT key FROM keyed WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10),
judged AS (SELECT *, key IN (FROM common) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

FILTER_INTERACTIONS = r"""
WITH texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (
    SELECT *, regexp_extract_all(text, '[^ \x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS original
    FROM texts),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > original, 'E', '')) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
runs AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS lost_at
    FROM judged, orders, range(1, 6) AS steps(step)),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (lost_at > step) AS kept,
           count(*) FILTER (lost_at = step) AS removed,
           count(*) FILTER (lost_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (lost_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (lost_at = step AND toxic = 1) AS toxic_lost
    FROM runs GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted"""

MINHASH_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
                                  FOR n IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS members
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \x09-\x0D]+') AS words FROM lowered)),
shingles AS MATERIALIZED (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, via) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT other, via FROM reached JOIN links ON doc_id = one WHERE via < other)
SELECT doc_id, len(members) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(via) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
