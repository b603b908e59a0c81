-- A list of tags as words, without language prefixes and hyphens.
list_transform(lambda tag: replace(regexp_replace(tag, '^[^:]*:', ''), '-', ' '))
.list_aggregate('string_agg', ' ')
