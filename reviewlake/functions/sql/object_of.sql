-- A line as JSON if it is one object, else null.
CASE WHEN json_valid($value) THEN CASE WHEN json_type($value) = 'OBJECT' THEN CAST($value AS JSON) END END
