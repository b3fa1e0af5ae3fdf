SELECT row_number() OVER (ORDER BY date_key[1] // 100, order_id) AS order_pk, order_id AS order_bk,
       date_key[1] AS fk_date_ordered_received, time_key[1] AS fk_time_ordered_received,
       date_key[5] AS fk_date_cancelled, time_key[5] AS fk_time_cancelled
FROM life_cycle
