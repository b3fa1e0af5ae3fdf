SELECT report_month, method_id, count(line_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
       count(*) FILTER (status_id = 1) AS received, count(*) FILTER (status_id = 4) AS delivered,
       count(*) FILTER (status_id = 5) AS cancelled, count(*) FILTER (status_id = 6) AS returned
FROM (
    SELECT order_month AS report_month, method_id, line_id, order_id, total_price FROM sale
    UNION ALL BY NAME
    SELECT date_key // 100 AS report_month, method_id, status_id
    FROM milestone WHERE status_id IN (1, 4, 5, 6)
)
GROUP BY ALL
