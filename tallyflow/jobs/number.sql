-- The count in column `total`, or null if it is not a 64-bit integer.
TRY_CAST(regexp_extract(replace(total, '.', ''), '^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$', 1) AS BIGINT)
