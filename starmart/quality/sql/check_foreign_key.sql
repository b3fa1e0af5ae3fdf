WITH reference (child_table, child_column, parent, id) AS (
    SELECT 'book_author', 'book_id', 'book', book_id FROM book_author
    UNION ALL SELECT 'book_author', 'author_id', 'author', author_id FROM book_author
    UNION ALL
    SELECT 'customer_address', 'customer_id', 'customer', customer_id FROM customer_address
    UNION ALL SELECT 'customer_address', 'address_id', 'address', address_id FROM customer_address
    UNION ALL
    SELECT 'customer_address', 'status_id', 'list address_status', status_id FROM customer_address
    UNION ALL SELECT 'address', 'country_id', 'list country', country_id FROM address
    UNION ALL SELECT 'book', 'language_id', 'list book_language', language_id FROM book
    UNION ALL SELECT 'book', 'publisher_id', 'list publisher', publisher_id FROM book
    UNION ALL SELECT 'cust_order', 'customer_id', 'customer', customer_id FROM cust_order
    UNION ALL
    SELECT 'cust_order', 'shipping_method_id', 'method', shipping_method_id FROM cust_order
    UNION ALL SELECT 'cust_order', 'dest_address_id', 'address', dest_address_id FROM cust_order
    UNION ALL SELECT 'order_line', 'order_id', 'order', order_id FROM order_line
    UNION ALL SELECT 'order_line', 'book_id', 'book', book_id FROM order_line
    UNION ALL SELECT 'order_history', 'order_id', 'order', order_id FROM order_history
    UNION ALL SELECT 'order_history', 'status_id', 'status', status_id FROM order_history
),
known (parent, id) AS (
    SELECT 'list ' || list_name, entry_id FROM lookup_entry
    UNION ALL SELECT 'book', book_id FROM book
    UNION ALL SELECT 'author', author_id FROM author
    UNION ALL SELECT 'customer', customer_id FROM store_customer
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'method', method_id FROM shipping_method
    UNION ALL SELECT 'order', order_id FROM cust_order
    UNION ALL SELECT 'status', status_id FROM status
)
SELECT child_table, child_column, id AS missing_id, count(*) AS child_rows
FROM reference ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
