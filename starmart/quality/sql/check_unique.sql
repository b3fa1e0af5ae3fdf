SELECT target_table, key_1, key_2, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM (
    SELECT 'fact_order_line', line_id, order_id, t::TEXT FROM order_line t
    UNION ALL SELECT 'dim_book_author', book_id, author_id, t::TEXT FROM book_author t
    UNION ALL SELECT 'dim_cust_add', customer_id, address_id, t::TEXT FROM customer_address t
    UNION ALL
    SELECT 'fact_order_life_cycle', order_id, 1, t::TEXT
    FROM order_history t WHERE status_id = 1 AND order_id IS NOT NULL
) AS grains (target_table, key_1, key_2, whole)
GROUP BY ALL HAVING count(*) > 1
