-- All pairs that share 80% of their four-word shingles, and the least id that each document reaches.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), sets AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(length - 3, 1)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
       min(root) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
