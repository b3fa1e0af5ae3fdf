SELECT order_id, order_date::DATE AS day FROM cust_order
