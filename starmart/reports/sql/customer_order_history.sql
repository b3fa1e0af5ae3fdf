SELECT customer_id, order_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY moment[1], order_id) AS order_number,
       moment[1] AS received_at, moment[2] AS pending_at, moment[3] AS in_progress_at,
       moment[4] AS delivered_at, moment[5] AS cancelled_at, moment[6] AS returned_at,
       status_name AS current_status, coalesce(lines, 0) AS units,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue
FROM life_cycle
JOIN status USING (status_id)
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(total_price) AS revenue FROM sale GROUP BY ALL)
    USING (order_id)
