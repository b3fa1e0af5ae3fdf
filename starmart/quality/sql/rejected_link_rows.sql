SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_cust_add' AS table_name, customer_id AS key_1, address_id AS key_2,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM buyers) THEN 'no_customer'
                WHEN address_id NOT IN (SELECT address_id FROM places) THEN 'no_address'
                WHEN entry_id IS NULL THEN 'missing_lookup'
                WHEN entry_name IS NULL THEN 'null_value'
                WHEN length(entry_name) > 50 THEN 'too_long' END AS reason
    FROM customer_address
    LEFT JOIN lookup_entry ON list_name = 'address_status' AND entry_id = status_id
    UNION ALL
    SELECT 'dim_book_author', book_id, author_id,
           CASE WHEN book_id NOT IN (SELECT book_id FROM titles) THEN 'no_book'
                WHEN author_id NOT IN (SELECT author_id FROM writers) THEN 'no_author' END
    FROM book_author
)
WHERE reason IS NOT NULL
GROUP BY ALL
