WITH counts AS (
    SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS document_count,
        (SELECT count(DISTINCT [code]) FROM raw_products) AS n
    FROM (${document_terms}) GROUP BY term
)
SELECT term, (row_number() OVER (ORDER BY occurrences DESC, term))::INT AS term_rank,
    occurrences, document_count, ln((1 + n) / (1 + document_count)) + 1 AS idf
FROM counts WHERE document_count BETWEEN 5 AND 0.95 * n
QUALIFY term_rank <= 500
