-- One row for each word and each pair of adjacent words of each clean row.
WITH tokens AS (
    SELECT row_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT row_id, regexp_extract_all(lower(text_all), '[\pL\pN_]{2,}') AS found
        FROM (${ratio_features})
    )
), words AS (
    SELECT *, lead(word) OVER (PARTITION BY row_id ORDER BY place) AS next_word
    FROM tokens ANTI JOIN stop_words USING (word)
)
SELECT * FROM (SELECT row_id, unnest([word, word || ' ' || next_word]) AS term FROM words)
WHERE term IS NOT NULL
