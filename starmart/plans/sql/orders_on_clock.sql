SELECT order_id, order_date, floor(epoch(order_date::TIME) + 0.5)::INT % 86400 AS fk_time
FROM cust_order WHERE order_date IS NOT NULL
