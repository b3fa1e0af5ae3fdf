SELECT row_number() OVER (ORDER BY was.book_id IS NULL, now.book_id) AS book_key_pk,
       now.book_id AS book_id_bk, now.* EXCLUDE (book_id),
       CASE WHEN was.book_id IS NULL THEN 'inserted'
            WHEN now IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END AS outcome
FROM titles_now now
LEFT JOIN titles was ON was.book_id = now.book_id
