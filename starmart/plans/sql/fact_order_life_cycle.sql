SELECT row_number() OVER (ORDER BY date_key[1] // 100, order_id) AS order_pk,
       order_id AS order_bk, customer_id AS customer_bk, method_id AS method_id_bk,
       date_key[1] AS fk_date_ordered_received, time_key[1] AS fk_time_ordered_received,
       date_key[2] AS fk_date_pending, time_key[2] AS fk_time_pending,
       date_key[3] AS fk_date_delivery_in_progress, time_key[3] AS fk_time_delivery_in_progress,
       date_key[4] AS fk_date_delivered, time_key[4] AS fk_time_delivered,
       date_key[5] AS fk_date_cancelled, time_key[5] AS fk_time_cancelled,
       date_key[6] AS fk_date_returned, time_key[6] AS fk_time_returned
FROM life_cycle
