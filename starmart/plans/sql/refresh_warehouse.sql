WITH record AS (
    SELECT 1 AS run, * FROM usable_record WHERE recorded_at < '2025-07-01'
    UNION ALL
    SELECT 2, * FROM named_record
    SEMI JOIN buyers_now USING (customer_id) SEMI JOIN places_now USING (address_id)
),
credit AS (
    SELECT 1 AS run, book_id, author_id FROM usable_credit WHERE recorded_at < '2025-07-01'
    UNION
    SELECT 2, book_id, author_id FROM book_author
    SEMI JOIN titles_now USING (book_id) SEMI JOIN writers_now USING (author_id)
),
event AS (
    SELECT 1 AS run, order_id, status_id
    FROM usable_event SEMI JOIN trackable_order USING (order_id) WHERE recorded_at < '2025-07-01'
    UNION
    SELECT 2, order_id, status_id FROM usable_event JOIN cust_order USING (order_id)
    SEMI JOIN buyers_now USING (customer_id) SEMI JOIN methods_now ON method_id = shipping_method_id
),
line AS (
    SELECT unnest([1, 2]) AS run, line_id FROM sale WHERE order_date < '2025-07-01'
    UNION
    SELECT 2, line_id FROM headed_line JOIN methods_now USING (method_id)
    SEMI JOIN titles_now USING (book_id)
    SEMI JOIN buyers_now USING (customer_id)
    SEMI JOIN places_now USING (address_id)
    WHERE abs(price + cost) < 100000000 AND order_year BETWEEN 2022 AND 2025
),
-- Each table after each run, as one text for the key and one for the content.
state (table_name, run, key, content) AS (
    SELECT 'dim_ship_method', 1, method_id::TEXT, t::TEXT FROM methods t
    UNION ALL SELECT 'dim_ship_method', 2, method_id::TEXT, t::TEXT FROM methods_now t
    UNION ALL SELECT 'dim_address', 1, address_id::TEXT, t::TEXT FROM places t
    UNION ALL SELECT 'dim_address', 2, address_id::TEXT, t::TEXT FROM places_now t
    UNION ALL SELECT 'dim_author', 1, author_id::TEXT, t::TEXT FROM writers t
    UNION ALL SELECT 'dim_author', 2, author_id::TEXT, t::TEXT FROM writers_now t
    UNION ALL SELECT 'dim_book', 1, book_id::TEXT, t::TEXT FROM titles t
    UNION ALL SELECT 'dim_book', 2, book_id::TEXT, t::TEXT FROM titles_now t
    UNION ALL (
        SELECT DISTINCT ON (run, customer_id) 'dim_customer', run, customer_id::TEXT,
               (first_name, last_name, email, address_id, status_id)::TEXT
        FROM (SELECT 1 AS run, * FROM buyers UNION ALL SELECT 2, * FROM buyers_now)
        LEFT JOIN record USING (run, customer_id)
        ORDER BY recorded_at DESC, address_id DESC, status_id DESC
    )
    UNION ALL (
        SELECT DISTINCT ON (run, customer_id, address_id) 'dim_cust_add', run,
               (customer_id, address_id)::TEXT, status_id::TEXT
        FROM record ORDER BY recorded_at DESC, status_id DESC
    )
    UNION ALL
    SELECT 'dim_book_author', run, (book_id, author_id)::TEXT, weight.weight::TEXT
    FROM (SELECT *, count(*) OVER (PARTITION BY run, book_id) AS authors FROM credit)
    JOIN weight USING (authors)
    UNION ALL SELECT 'fact_order_line', run, line_id::TEXT, '' FROM line
    UNION ALL
    SELECT 'fact_order_life_cycle', run, order_id::TEXT, count(*)::TEXT
    FROM event GROUP BY run, order_id HAVING min(status_id) = 1
),
compared AS (
    SELECT table_name, count(*) AS runs, count(DISTINCT content) AS contents
    FROM state GROUP BY table_name, key
)
SELECT table_name, count(*) FILTER (runs = 1) AS inserted,
       count(*) FILTER (contents = 2) AS updated,
       count(*) FILTER (runs = 2 AND contents = 1) AS unchanged
FROM unnest(['dim_ship_method', 'dim_address', 'dim_customer', 'dim_cust_add', 'dim_author',
             'dim_book', 'dim_book_author', 'fact_order_line', 'fact_order_life_cycle'])
    AS loaded (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
