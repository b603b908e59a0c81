-- A number, or null for NaN.
list_value().list_filter(lambda number: NOT isnan(number)).list_extract(1)
