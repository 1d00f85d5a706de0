"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda n: concat_ws(' ', words[n], words[n + 1])
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n:n + width - 1], ' ')
    )) AS passage
    FROM items
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n:n + width - 1], ' ')
    )) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word_no
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
