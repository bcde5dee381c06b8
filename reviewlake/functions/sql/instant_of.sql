-- A review date as a UTC timestamp, or null.
CASE
  WHEN regexp_full_match($value, ' *(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)'
                                 || ' \d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800) \d{4} *')
       AND right(trim($value, ' '), 4) <> '0000'
    THEN make_timestamp(epoch_us(try_strptime(substr(trim($value, ' '), 5), '%b %d %H:%M:%S %z %Y')))
  WHEN regexp_full_match($value, ' *\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)? *')
       AND left(trim($value, ' '), 4) <> '0000'
    THEN TRY_CAST(trim($value, ' Z') AS TIMESTAMP)
END
