"""Brute-force DuckDB reference queries for the output of the near-duplicate jobs."""

# Connected components: the smallest ID reachable from each ID over the symmetric `links(src, dst)`.
_CLASSES = """
reached(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT reached.src, links.dst FROM reached JOIN links ON links.src = reached.dst
),
classes AS (SELECT src, least(src, min(dst)) AS root FROM reached GROUP BY src)"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
),
placed AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT row_id, doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id),
postings AS (SELECT * FROM shingles JOIN sizes USING (row_id)),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_id, a.doc_id, a.size, b.row_id, b.doc_id, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),{_CLASSES}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM texts LEFT JOIN sizes USING (row_id) LEFT JOIN classes ON src = doc_id
"""

EMBEDDING_DUPLICATE_CLASSES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.row_id, a.vec_id AS src, b.vec_id AS dst
    FROM usable a JOIN usable b ON a.row_id <> b.row_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) END >= 0.95
),
per_row AS (SELECT src, count(*) AS n_links FROM links GROUP BY row_id, src),
per_id AS (SELECT src AS vec_id, max(n_links) AS n_links FROM per_row GROUP BY src),{_CLASSES}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(root, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN per_id USING (vec_id) LEFT JOIN classes ON src = vec_id
WHERE vec_id IS NOT NULL
"""
