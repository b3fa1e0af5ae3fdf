SELECT DISTINCT ON (order_id) order_id, history_id, status_id, status_name, status_date,
       count(*) OVER (PARTITION BY order_id) AS event_count
FROM logged_event JOIN status USING (status_id)
ORDER BY status_date DESC, status_id DESC, history_id DESC
