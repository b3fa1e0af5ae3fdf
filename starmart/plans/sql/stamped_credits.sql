-- Everything but the time of the load.
SELECT book_id, author_id, recorded_at FROM book_author
