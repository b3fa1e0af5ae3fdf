SELECT table_name, given AS source_rows, given - usable AS rejected_rows,
       usable - loaded AS merged_rows, loaded AS loaded_rows
FROM (
    VALUES
    ('dim_ship_method', (SELECT count(*) FROM shipping_method),
        (SELECT count(*) FROM methods), (SELECT count(*) FROM methods)),
    ('dim_address', (SELECT count(*) FROM address),
        (SELECT count(*) FROM places), (SELECT count(*) FROM places)),
    ('dim_customer', (SELECT count(*) FROM store_customer),
        (SELECT count(*) FROM buyers), (SELECT count(*) FROM buyers)),
    ('dim_cust_add', (SELECT count(*) FROM customer_address),
        (SELECT count(*) FROM usable_record), (SELECT count(*) FROM link)),
    ('dim_author', (SELECT count(*) FROM author),
        (SELECT count(*) FROM writers), (SELECT count(*) FROM writers)),
    ('dim_book', (SELECT count(*) FROM book),
        (SELECT count(*) FROM titles), (SELECT count(*) FROM titles)),
    ('dim_book_author', (SELECT count(*) FROM book_author),
        (SELECT count(*) FROM usable_credit), (SELECT count(*) FROM bridge))
) AS counts (table_name, given, usable, loaded)
