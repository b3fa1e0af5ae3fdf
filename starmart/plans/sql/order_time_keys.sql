SELECT order_id, floor(epoch(order_date::TIME) + 0.5)::INT % 86400 AS time_key FROM cust_order
