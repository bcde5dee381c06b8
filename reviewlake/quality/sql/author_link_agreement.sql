WITH sets AS (
  SELECT book_id, link_kind, list_sort(list(DISTINCT author_id)) AS ids
  FROM ${build_bridge}
  WHERE author_id IS NOT NULL
  GROUP BY book_id, link_kind
)
SELECT book_id,
       coalesce(max(len(ids)) FILTER (link_kind = 'key'), 0) AS key_authors,
       coalesce(max(len(ids)) FILTER (link_kind = 'list'), 0) AS list_authors,
       coalesce(max(len(ids)) FILTER (link_kind = 'name'), 0) AS name_authors,
       len(list_distinct(flatten(list(ids)))) AS all_authors,
       CASE
         WHEN count(ids) = 0 THEN 'unlinked'
         WHEN count(DISTINCT ids) = 1 THEN 'agree'
         WHEN len(list_reduce(list(ids), lambda a, b: list_intersect(a, b))) > 0 THEN 'overlap'
         ELSE 'conflict'
       END AS verdict
FROM (SELECT DISTINCT book_id FROM books WHERE book_id IS NOT NULL) LEFT JOIN sets USING (book_id)
GROUP BY book_id
