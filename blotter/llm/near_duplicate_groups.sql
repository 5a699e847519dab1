WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start : start + 3], ' ') FOR start IN range(1, greatest(len(words) - 3, 1) + 1)]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(*) AS n FROM shingled GROUP BY doc_id
), in_common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingled one JOIN shingled other USING (shingle) WHERE one.doc_id != other.doc_id GROUP BY ALL
), linked AS (
    SELECT a, b FROM in_common JOIN set_sizes one ON one.doc_id = a JOIN set_sizes other ON other.doc_id = b
    WHERE 100 * in_common.n >= 80 * (one.n + other.n - in_common.n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN linked ON a = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN set_sizes USING (doc_id)
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
