WITH line AS (
    SELECT book_id, price, customer_id, dest_address_id, shipping_method_id
    FROM (SELECT DISTINCT * FROM order_line)
    JOIN cust_order USING (order_id)
    LEFT JOIN shipping_method ON method_id = shipping_method_id
    WHERE year(order_date) BETWEEN 2022 AND 2025 AND abs(price + coalesce(cost, 0)) < 100000000
      AND book_id IS NOT NULL AND customer_id IS NOT NULL
      AND dest_address_id IS NOT NULL AND shipping_method_id IS NOT NULL
),
blocked AS (
    SELECT 'dim_book' AS table_name, book_id AS business_key, price,
           book_id IN (SELECT book_id FROM titles_now) AS fix_pending
    FROM line ANTI JOIN titles USING (book_id)
    UNION ALL
    SELECT 'dim_customer', customer_id, price, customer_id IN (SELECT customer_id FROM buyers_now)
    FROM line ANTI JOIN buyers USING (customer_id)
    UNION ALL
    SELECT 'dim_address', dest_address_id, price,
           dest_address_id IN (SELECT address_id FROM places_now)
    FROM line ANTI JOIN places ON address_id = dest_address_id
    UNION ALL
    SELECT 'dim_ship_method', shipping_method_id, price,
           shipping_method_id IN (SELECT method_id FROM methods_now)
    FROM line ANTI JOIN methods ON method_id = shipping_method_id
)
SELECT table_name, business_key, coalesce(rejected_master.reason, 'absent') AS reason,
       count(*) AS blocked_lines, coalesce(sum(price), 0)::DECIMAL(20, 2) AS blocked_revenue,
       fix_pending
FROM blocked LEFT JOIN rejected_master USING (table_name, business_key)
WHERE business_key IS NOT NULL
GROUP BY ALL
