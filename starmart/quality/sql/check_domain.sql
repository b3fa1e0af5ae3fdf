SELECT table_name, row_id, column_name, length(value)::INT AS actual_size, max_size
FROM (
    SELECT 'shipping_method', method_id, 'method_name', method_name, 100 FROM shipping_method
    UNION ALL SELECT 'author', author_id, 'author_name', author_name, 200 FROM author
    UNION ALL SELECT 'book', book_id, 'title', title, 500 FROM book
    UNION ALL SELECT 'book', book_id, 'isbn13', isbn13, 20 FROM book
    UNION ALL SELECT 'address', address_id, 'street_number', street_number, 20 FROM address
    UNION ALL SELECT 'address', address_id, 'street_name', street_name, 150 FROM address
    UNION ALL SELECT 'address', address_id, 'city', city, 100 FROM address
    UNION ALL
    SELECT 'store_customer', customer_id, 'first_name', first_name, 100 FROM store_customer
    UNION ALL SELECT 'store_customer', customer_id, 'last_name', last_name, 100 FROM store_customer
    UNION ALL SELECT 'store_customer', customer_id, 'email', email, 200 FROM store_customer
    UNION ALL
    SELECT list_name, entry_id, 'entry_name', entry_name,
           CASE list_name WHEN 'country' THEN 100 WHEN 'book_language' THEN 100
                          WHEN 'publisher' THEN 200 WHEN 'address_status' THEN 50 END
    FROM lookup_entry
    UNION ALL
    SELECT list_name, entry_id, 'entry_code', entry_code, 8
    FROM lookup_entry WHERE list_name = 'book_language'
) AS texts (table_name, row_id, column_name, value, max_size)
WHERE length(value) > max_size
UNION ALL
SELECT 'order_line', line_id, 'total_price', 9, 8
FROM headed_line JOIN shipping_method USING (method_id) WHERE abs(price + cost) >= 100000000
