-- A text read as a 32-bit integer, or null.
TRY_CAST(regexp_extract($value, '^[[:space:]]*([+-]?[0-9]+)(\.[0-9]*)?[[:space:]]*$', 1) AS INTEGER)
