WITH early AS MATERIALIZED (SELECT * FROM review_changes WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2025-01-16'))
SELECT 1 AS delivery, * FROM (WITH review_changes AS (SELECT * FROM early) SELECT * FROM ${layers_by_book})
UNION ALL
SELECT unnest([2, 3]), * FROM ${layers_by_book}
