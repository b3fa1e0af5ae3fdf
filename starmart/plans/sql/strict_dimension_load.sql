SELECT table_name, candidates AS candidate_rows, candidates - sound AS violating_rows,
       if(candidates = sound, candidates, 0) AS stored_rows
FROM (
    VALUES
    ('dim_ship_method', (SELECT count(*) FROM shipping_method), (SELECT count(*) FROM methods)),
    ('dim_customer', (SELECT count(*) FROM store_customer), (SELECT count(*) FROM buyers)),
    ('dim_author', (SELECT count(*) FROM author), (SELECT count(*) FROM writers)),
    ('dim_address',
        (SELECT count(*) FROM address
         JOIN lookup_entry ON list_name = 'country' AND entry_id = country_id),
        (SELECT count(*) FROM places)),
    ('dim_book',
        (SELECT count(*) FROM book
         JOIN lookup_entry l ON l.list_name = 'book_language' AND l.entry_id = language_id
         JOIN lookup_entry p ON p.list_name = 'publisher' AND p.entry_id = publisher_id),
        (SELECT count(*) FROM titles))
) AS counts (table_name, candidates, sound)
