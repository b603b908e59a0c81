-- The decimal number that a text trims to, or ''.
${trimmed}.regexp_extract('^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
