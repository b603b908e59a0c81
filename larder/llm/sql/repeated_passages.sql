-- The words that lie in no window of 13 which a document with a smaller id has too.
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), starts AS (
    SELECT doc_id, word, place,
           len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_copy
    FROM passages
), judged AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
