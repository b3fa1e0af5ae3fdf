SELECT DISTINCT line.*,
       CASE WHEN header.order_id IS NULL THEN 'no_order'
            WHEN titles.book_id IS NULL THEN 'no_book'
            WHEN buyers.customer_id IS NULL THEN 'no_customer'
            WHEN methods.method_id IS NULL THEN 'no_ship_method'
            WHEN places.address_id IS NULL THEN 'no_address'
            WHEN coalesce(year(order_date), 0) NOT BETWEEN 2022 AND 2025 THEN 'no_date'
            WHEN price IS NULL THEN 'null_price' ELSE 'overflow' END AS reason
FROM order_line line
ANTI JOIN sale USING (line_id)
LEFT JOIN cust_order header ON header.order_id = line.order_id
LEFT JOIN titles ON titles.book_id = line.book_id
LEFT JOIN buyers ON buyers.customer_id = header.customer_id
LEFT JOIN methods ON methods.method_id = header.shipping_method_id
LEFT JOIN places ON places.address_id = header.dest_address_id
