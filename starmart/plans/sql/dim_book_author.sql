-- Everything but the time of the load.
SELECT row_number() OVER (ORDER BY book_id, author_id) AS book_author_pk,
       book_key_fk, author_key_fk, book_id AS book_bk, author_id AS author_bk,
       weight AS weighting_factor
FROM bridge
JOIN (SELECT book_id, row_number() OVER (ORDER BY book_id) AS book_key_fk FROM titles)
    USING (book_id)
JOIN (SELECT author_id, row_number() OVER (ORDER BY author_id) AS author_key_fk FROM writers)
    USING (author_id)
