SELECT row_number() OVER (ORDER BY author_id) AS author_pk, * RENAME (author_id AS author_bk)
FROM writers
