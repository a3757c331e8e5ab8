"""DuckDB reference queries for the corpus jobs, covering the columns expressible in SQL."""

_LOWERCASE_EXPR = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_EXPR = rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+')"

EXACT_NOTICES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
positions AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one,
           unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM worded),
places AS (
    SELECT doc_id, place,
           CASE WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
                WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
                WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved'
           END AS label
    FROM positions
    WHERE label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
"""

EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, two, three, four) AS shingle
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one,
                 unnest(words[2:]) AS two, unnest(words[3:]) AS three, unnest(words[4:]) AS four
          FROM worded)
    WHERE four IS NOT NULL OR place = 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

RECORD_TYPES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(min(page_id) OVER same, page_id) AS refers_to
FROM pages
WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
