WITH opened_early AS (
    SELECT order_id FROM usable_event WHERE status_id = 1 AND recorded_at < '2025-07-01'
),
kept AS (
    SELECT DISTINCT ON (order_id, status_id) *,
           if(recorded_at < '2025-07-01' AND order_id IN (FROM opened_early), 1, 2) AS run
    FROM usable_event ORDER BY run, status_date
),
refreshed AS (
    SELECT order_id, min(run) AS load_run, map(list(status_id), list(date_key)) AS date_key,
           map(list(status_id), list(time_key)) AS time_key
    FROM kept GROUP BY order_id HAVING min(status_id) = 1
)
SELECT row_number() OVER (ORDER BY load_run, date_key[1] // 100, order_id) AS order_pk,
       order_id AS order_bk, customer_id AS customer_bk, method_id AS method_id_bk,
       date_key[1] AS fk_date_ordered_received, time_key[1] AS fk_time_ordered_received,
       date_key[2] AS fk_date_pending, time_key[2] AS fk_time_pending,
       date_key[3] AS fk_date_delivery_in_progress, time_key[3] AS fk_time_delivery_in_progress,
       date_key[4] AS fk_date_delivered, time_key[4] AS fk_time_delivered,
       date_key[5] AS fk_date_cancelled, time_key[5] AS fk_time_cancelled,
       date_key[6] AS fk_date_returned, time_key[6] AS fk_time_returned, load_run
FROM refreshed JOIN trackable_order USING (order_id)
