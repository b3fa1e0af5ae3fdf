SELECT table_name, row_id, count(*) AS row_count
FROM (
    SELECT 'shipping_method', method_id FROM shipping_method
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'store_customer', customer_id FROM store_customer
    UNION ALL SELECT 'author', author_id FROM author
    UNION ALL SELECT 'book', book_id FROM book
    UNION ALL SELECT 'cust_order', order_id FROM cust_order
    UNION ALL SELECT 'order_line', line_id FROM order_line
    UNION ALL SELECT 'order_history', history_id FROM order_history
    UNION ALL SELECT 'source_change', change_id FROM source_change
) AS ids (table_name, row_id)
GROUP BY table_name, row_id
HAVING row_id IS NULL OR count(*) > 1
