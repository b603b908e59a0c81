-- Text without Unicode white space at its ends.
regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
