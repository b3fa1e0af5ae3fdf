SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows
FROM (
    UNPIVOT (
        SELECT 'shipping_method' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['method_name', 'cost']))
        FROM shipping_method
        UNION ALL BY NAME
        SELECT 'author' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['author_name']))
        FROM author
        UNION ALL BY NAME
        SELECT 'book' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['title', 'language_id', 'publisher_id']))
        FROM book
        UNION ALL BY NAME
        SELECT 'address' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['street_number', 'street_name', 'city', 'country_id']))
        FROM address
        UNION ALL BY NAME
        SELECT 'store_customer' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['first_name', 'last_name', 'email']))
        FROM store_customer
        UNION ALL BY NAME
        SELECT 'customer_address' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['status_id']))
        FROM customer_address
        UNION ALL BY NAME
        SELECT 'cust_order' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['order_date', 'customer_id', 'shipping_method_id',
                              'dest_address_id']))
        FROM cust_order
        UNION ALL BY NAME
        SELECT 'order_line' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['order_id', 'book_id', 'price']))
        FROM order_line
        UNION ALL BY NAME
        SELECT 'order_history' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['order_id', 'status_id', 'status_date']))
        FROM order_history
        UNION ALL BY NAME
        SELECT 'lookup_entry' AS table_name, count(*) AS checked_rows,
               count(COLUMNS(['entry_name']))
        FROM lookup_entry
    ) ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME column_name VALUE filled
)
