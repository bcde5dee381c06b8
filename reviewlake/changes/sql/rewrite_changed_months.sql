WITH versions AS (
  SELECT coalesce(strftime(${instant_of(date_added)}, '%Y-%m'), 'undated') AS review_month,
         bool_or(side = 'before') AS was_stored, bool_or(side = 'after') AS is_stored
  FROM (
    SELECT *, 'before' AS side FROM ${clean_reviews}
    UNION ALL SELECT * EXCLUDE (last_change_id), 'after' FROM ${upsert_reviews}
  )
  GROUP BY review_id, book_id, user_id, rating, review_text, n_votes, date_added
)
SELECT review_month, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (is_stored) AS rows_after,
       bool_or(was_stored <> is_stored) AS rewritten
FROM versions
GROUP BY review_month
