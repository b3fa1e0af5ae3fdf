SELECT book_id, min(book_id) OVER edition AS first_book_id, count(*) OVER edition AS entries
FROM (SELECT book_id, regexp_replace(isbn13, '[- ]', '', 'g') AS isbn FROM titles)
WHERE isbn != ''
WINDOW edition AS (PARTITION BY isbn)
QUALIFY entries > 1
