SELECT row_id, term, count(*)::INT AS term_count,
    count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM (${document_terms}) JOIN (${text_vocabulary}) USING (term)
GROUP BY row_id, term, idf
