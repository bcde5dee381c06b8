-- Each review of the reporting table once.
SELECT DISTINCT review_id, book_id, rating, ${words_in(review_text)} AS words FROM ${prepare_reporting}
