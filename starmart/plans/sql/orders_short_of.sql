SELECT order_id AS order_bk, date_key[1] AS fk_date_ordered_received,
       time_key[1] AS fk_time_ordered_received
FROM life_cycle WHERE date_key[4] IS NULL
