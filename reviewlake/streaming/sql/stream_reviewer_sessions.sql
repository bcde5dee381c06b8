WITH gaps AS (
  SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS gap
  FROM ${tidy_changes}
  WHERE change_type <> 'delete' AND NOT ${blank(user_id)}
)
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
       count(DISTINCT book_id) AS book_count
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY changed_at) AS sitting FROM gaps)
GROUP BY user_id, sitting
