SELECT order_id, order_date, history_id, status_date
FROM cust_order JOIN order_history USING (order_id) WHERE status_id = 1
