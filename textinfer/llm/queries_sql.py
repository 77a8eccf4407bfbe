"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 1, 2)), lambda i: w[i:i + 2])) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b, x.n_shingles + y.n_shingles = 2 * n AS is_equal
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, coalesce(min(b), doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id) LEFT JOIN links ON a = doc_id AND is_equal
GROUP BY doc_id, n_shingles
"""

EXACT_COPIES = r"""
SELECT doc_id, first_value(doc_id) OVER (same ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > earliest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', earliest, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS earliest
    FROM pages)
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS w FROM documents)),
windows AS (
    SELECT *, count(*) OVER ahead AS size, sha256(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *,
        size = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS again
    FROM windows),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats),
totals AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id),
islands AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island
    FROM marked WHERE removed),
cuts AS (
    SELECT doc_id, list(span ORDER BY span) AS spans
    FROM (
        SELECT doc_id, {{'first': min(place)::INT, 'end': (max(place) + 1)::INT}} AS span
        FROM islands GROUP BY doc_id, island)
    GROUP BY doc_id)
SELECT doc_id, n_words, n_removed, sha256(coalesce(kept, '')) AS kept_sha256,
    coalesce(spans, []) AS spans
FROM totals LEFT JOIN cuts USING (doc_id)
"""
