SELECT * REPLACE (
         ${title_case_of(title)} AS title, ${title_case_of(name)} AS name,
         coalesce(language, 'Unknown') AS language, coalesce(${integer_of(n_votes)}, 0) AS n_votes
       ),
       ${instant_of(date_added)} AS date_added_ts
FROM ${curate_reviews_from_lists}
WHERE NOT (${blank(review_id)} OR ${blank(book_id)} OR ${blank(author_id)} OR ${blank(user_id)}) AND rating BETWEEN 1 AND 5
