SELECT order_id,
       min(status_date) FILTER (status_id = 1) AS received_at,
       min(status_date) FILTER (status_id = 2) AS pending_at,
       min(status_date) FILTER (status_id = 3) AS in_progress_at,
       min(status_date) FILTER (status_id = 4) AS delivered_at,
       min(status_date) FILTER (status_id = 5) AS cancelled_at,
       min(status_date) FILTER (status_id = 6) AS returned_at
FROM logged_event GROUP BY order_id
