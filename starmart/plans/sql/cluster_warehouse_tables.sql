WITH lookup_key (table_name, key) AS (
    SELECT 'dim_customer', customer_id FROM buyers
    UNION ALL SELECT 'dim_book', book_id FROM titles
    UNION ALL SELECT 'dim_author', author_id FROM writers
    UNION ALL SELECT 'dim_address', address_id FROM places
    UNION ALL SELECT 'dim_ship_method', method_id FROM methods
    UNION ALL SELECT 'dim_cust_add', customer_id FROM link
    UNION ALL SELECT 'dim_book_author', book_id FROM bridge
)
SELECT table_name, 0 AS order_month, count(key) AS row_count, count(DISTINCT key) AS key_count,
       min(key) AS min_key, max(key) AS max_key
FROM unnest(['dim_customer', 'dim_book', 'dim_author', 'dim_address', 'dim_ship_method',
             'dim_cust_add', 'dim_book_author']) AS dimension (table_name)
LEFT JOIN lookup_key USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'fact_order_line', order_month, count(*), count(DISTINCT order_id),
       min(order_id), max(order_id)
FROM sale GROUP BY order_month
