SELECT *, CASE WHEN ${blank(date_added)} THEN 'missing' WHEN date_added_ts IS NULL THEN 'unparsed' ELSE 'parsed' END AS status
FROM (SELECT review_id, date_added, ${instant_of(date_added)} AS date_added_ts FROM reviews)
