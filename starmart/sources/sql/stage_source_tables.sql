SELECT table_name, source_rows, staged_rows, coalesce(nulls, 0)::BIGINT AS null_cells
FROM (
    SELECT 'shipping_method', (SELECT count(*) FROM shipping_method), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM shipping_method)
    UNION ALL
    SELECT 'address', (SELECT count(*) FROM address), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM address)
    UNION ALL
    SELECT 'store_customer', (SELECT count(*) FROM store_customer), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM store_customer)
    UNION ALL
    SELECT 'author', (SELECT count(*) FROM author), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM author)
    UNION ALL
    SELECT 'book', (SELECT count(*) FROM book), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM book)
    UNION ALL
    SELECT 'lookup_entry', (SELECT count(*) FROM lookup_entry), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM lookup_entry)
    UNION ALL
    SELECT 'customer_address', (SELECT count(*) FROM customer_address), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM customer_address)
    UNION ALL
    SELECT 'book_author', (SELECT count(*) FROM book_author), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM book_author)
    UNION ALL
    SELECT 'cust_order', (SELECT count(*) FROM cust_order), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM cust_order)
    UNION ALL
    SELECT 'order_line', (SELECT count(*) FROM order_line), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM order_line)
    UNION ALL
    SELECT 'order_history', (SELECT count(*) FROM order_history), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM order_history)
    UNION ALL
    SELECT 'source_change', (SELECT count(*) FROM source_change), count(*),
           sum(len([UNPACK(COLUMNS(*)::TEXT)]) - list_count([UNPACK(COLUMNS(*)::TEXT)]))
    FROM (SELECT DISTINCT * FROM source_change)
) AS counts (table_name, source_rows, staged_rows, nulls)
