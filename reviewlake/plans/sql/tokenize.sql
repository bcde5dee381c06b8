SELECT review_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS token
FROM (SELECT review_id, string_split(review_text, ' ') AS tokens FROM reviews)
