WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', run[1], run[2], run[3], run[4])
        FOR run IN list_zip(words, words[2:], words[3:], words[4:])[:greatest(len(words) - 3, 1)]
    ]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b, 2 * shared = x.n_shingles + y.n_shingles AS are_equal
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, component_id, coalesce(copy_of, doc_id) AS copy_of
FROM sizes
JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT a, min(b) AS copy_of FROM links WHERE are_equal GROUP BY ALL) ON a = doc_id
