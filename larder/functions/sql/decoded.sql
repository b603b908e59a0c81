-- Text with its numeric and HTML 4 named references replaced, where a semicolon closes them.
regexp_extract_all('&#?\w+;|&|[^&]+')
.list_transform(lambda piece: coalesce(chr(CASE
    WHEN regexp_full_match(piece, '&#[0-9]+;') THEN try_cast(piece[3:-2] AS INT)
    WHEN regexp_full_match(piece, '&#[xX]\w+;') THEN try_cast('0x' || piece[4:-2] AS INT)
    WHEN regexp_full_match(piece, '&\w+;') THEN (${named_characters})[piece[2:-2]]
END), piece))
.list_append('').list_aggregate('string_agg', '')
