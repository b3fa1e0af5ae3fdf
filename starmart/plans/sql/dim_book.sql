SELECT row_number() OVER (ORDER BY book_id) AS book_key_pk, * RENAME (book_id AS book_id_bk)
FROM titles
