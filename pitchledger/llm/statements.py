"""Brute-force DuckDB reference queries for the corpus jobs. They assume unique document ids."""

EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM normalised
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3])
         FOR i IN generate_series(1, greatest(len(w) - 3, 1))]) AS shingle
    FROM worded WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles,
        if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY list_sort(list(shingle))))
            AS class_id
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size,
    doc_id = component_id AS kept, class_id
FROM (SELECT doc_id, n_shingles, class_id, min(reached) AS component_id
      FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL)
"""

# Covers only the license scan columns that describe licenses mentioned by name.
LICENSE_MENTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), labelled AS (
    SELECT doc_id, len(w) AS n_words,
        [CASE WHEN w[i] IN ('mit', 'apache') AND w[i + 1] = 'license' THEN w[i]
              WHEN w[i] = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl' END
         FOR i IN generate_series(1, len(w))] AS found
    FROM worded
), placed AS (
    SELECT *, [i FOR i IN range(n_words) IF found[i + 1] IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base,
    list_min(places) AS first_word, list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
"""
