"""Brute-force DuckDB SQL reference implementations of the built-in queries of the same names."""

BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes
    FROM trimmed
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (goes) AS n_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = r"""
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS numbers
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asked.numbers, found.numbers), lambda pair: pair[1] * pair[2]
           )), 0)::BIGINT AS score
    FROM whole AS asked JOIN whole AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 90 * (one.size + other.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
