SELECT 'order_line' AS load_step, count(*) AS first_run_rows, 0::BIGINT AS second_run_rows,
       min(fk_date) AS first_date, max(fk_date) AS last_date
FROM sale
UNION ALL
SELECT ['ordered_received', 'pending', 'delivery_in_progress', 'delivered', 'cancelled',
        'returned'][status_id],
       count(date_key), 0, min(date_key), max(date_key)
FROM status LEFT JOIN milestone USING (status_id)
GROUP BY status_id
