SELECT order_id, order_date, date_sk AS fk_date
FROM cust_order JOIN calendar ON day = order_date::DATE
