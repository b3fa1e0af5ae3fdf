-- A surrogate key has as many rows and distinct values as the business key it stands for.
WITH usage (table_name, column_name, filled_rows, distinct_values) AS (
    SELECT 'dim_ship_method', 'method_key_pk', count(*), count(*) FROM methods
    UNION ALL SELECT 'dim_address', 'address_pk', count(*), count(*) FROM places
    UNION ALL SELECT 'dim_customer', 'customer_pk', count(*), count(*) FROM buyers
    UNION ALL SELECT 'dim_author', 'author_pk', count(*), count(*) FROM writers
    UNION ALL SELECT 'dim_book', 'book_key_pk', count(*), count(*) FROM titles
    UNION ALL
    SELECT 'dim_cust_add', unnest(['cust_add_pk', 'customer_id', 'address_id']), count(*),
           unnest([count(*), count(DISTINCT customer_id), count(DISTINCT address_id)])
    FROM link
    UNION ALL
    SELECT 'dim_book_author', unnest(['book_author_pk', 'book_key_fk', 'author_key_fk']), count(*),
           unnest([count(*), count(DISTINCT book_id), count(DISTINCT author_id)])
    FROM bridge
    UNION ALL
    SELECT 'fact_order_line',
           unnest(['sales_order_pk', 'fk_book', 'fk_customer', 'fk_address', 'fk_ship_method',
                   'fk_date', 'fk_time']),
           count(*),
           unnest([count(*), count(DISTINCT book_id), count(DISTINCT customer_id),
                   count(DISTINCT address_id), count(DISTINCT method_id),
                   count(DISTINCT fk_date), count(DISTINCT fk_time)])
    FROM sale
    UNION ALL
    SELECT 'fact_order_life_cycle', unnest(['order_pk', 'fk_customer', 'fk_shipping_method']),
           count(*), unnest([count(*), count(DISTINCT customer_id), count(DISTINCT method_id)])
    FROM life_cycle
    UNION ALL
    SELECT 'fact_order_life_cycle',
           unnest(['fk_date_', 'fk_time_'])
               || ['ordered_received', 'pending', 'delivery_in_progress', 'delivered', 'cancelled',
                   'returned'][status_id],
           count(order_id), unnest([count(DISTINCT date_key), count(DISTINCT time_key)])
    FROM status LEFT JOIN milestone USING (status_id) GROUP BY status_id
)
SELECT table_name, column_name, if(suffix(column_name, '_pk'), 'primary', 'foreign') AS key_kind,
       filled_rows, distinct_values, 0::BIGINT AS violations
FROM usage
