SELECT order_id, row_number() OVER (ORDER BY load_run, order_id) AS order_key, load_run
FROM (SELECT order_id, if(order_date < '2025-07-01', 1, 2) AS load_run FROM cust_order)
