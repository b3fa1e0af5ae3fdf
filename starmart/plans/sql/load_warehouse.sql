SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::DECIMAL(20, 2) AS control_total
FROM calendar
UNION ALL SELECT 'dim_time', 86400, NULL
UNION ALL SELECT 'dim_ship_method', count(*), coalesce(sum(cost), 0)::DECIMAL(20, 2) FROM methods
UNION ALL SELECT 'dim_address', count(*), NULL FROM places
UNION ALL SELECT 'dim_customer', count(*), NULL FROM buyers
UNION ALL SELECT 'dim_cust_add', count(*), NULL FROM link
UNION ALL SELECT 'dim_author', count(*), NULL FROM writers
UNION ALL SELECT 'dim_book', count(*), NULL FROM titles
UNION ALL SELECT 'dim_book_author', count(*), coalesce(sum(weight), 0)::DECIMAL(20, 2) FROM bridge
UNION ALL SELECT 'fact_order_line', count(*), coalesce(sum(total_price), 0)::DECIMAL(20, 2)
FROM sale
UNION ALL SELECT 'fact_order_life_cycle', count(*), NULL FROM life_cycle
