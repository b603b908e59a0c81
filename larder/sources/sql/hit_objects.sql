-- The objects in the hit lists of readable search pages.
SELECT * FROM (
    SELECT page_id, nova_class, generate_subscripts(hits, 1)::INT AS hit_no, unnest(hits) AS item
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.hits[*]') AS hits FROM search_pages
    )
) WHERE json_type(item) = 'OBJECT'
