SELECT * FROM order_history WHERE status_id = 4
