SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS date_key FROM cust_order
