WITH kept AS (
    SELECT DISTINCT ON (order_id, status_id) *, recorded_at >= '2025-07-01' AS is_new
    FROM usable_event SEMI JOIN trackable_order USING (order_id) ORDER BY is_new, status_date
)
SELECT order_id AS order_bk,
       date_key[1] AS fk_date_ordered_received, time_key[1] AS fk_time_ordered_received,
       date_key[2] AS fk_date_pending, time_key[2] AS fk_time_pending,
       date_key[3] AS fk_date_delivery_in_progress, time_key[3] AS fk_time_delivery_in_progress,
       date_key[4] AS fk_date_delivered, time_key[4] AS fk_time_delivered,
       date_key[5] AS fk_date_cancelled, time_key[5] AS fk_time_cancelled,
       date_key[6] AS fk_date_returned, time_key[6] AS fk_time_returned
FROM (
    SELECT order_id, map(list(status_id), list(date_key)) AS date_key,
           map(list(status_id), list(time_key)) AS time_key
    FROM kept GROUP BY order_id HAVING bool_or(status_id = 1 AND NOT is_new) AND bool_or(is_new)
)
