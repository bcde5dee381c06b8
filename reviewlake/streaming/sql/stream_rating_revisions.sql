WITH valid AS (SELECT * FROM ${tidy_changes} WHERE is_valid AND NOT ${blank(review_id)})
SELECT c.change_id AS create_change_id, e.change_id AS edit_change_id, c.review_id, c.book_id, c.rating AS first_rating,
       e.rating AS new_rating, (epoch_us(e.changed_at) - epoch_us(c.changed_at)) // 1000000 AS seconds_between
FROM valid c JOIN valid e ON e.review_id = c.review_id
WHERE c.change_type = 'create' AND e.change_type = 'edit' AND e.rating <> c.rating
  AND e.changed_at BETWEEN c.changed_at AND c.changed_at + INTERVAL 24 HOUR
