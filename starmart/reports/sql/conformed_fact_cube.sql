WITH fact AS (
    SELECT order_month AS report_month, (fk_time // 3600)::INT AS hour_of_day, customer_id,
           method_id, order_id, total_price, NULL AS status_id
    FROM sale
    UNION ALL
    SELECT (date_key // 100)::INT, (time_key // 3600)::INT, customer_id,
           method_id, NULL, NULL, status_id
    FROM milestone WHERE status_id IN (1, 4, 5, 6)
)
SELECT coalesce(nullif(concat_ws('+',
           if(grouping(report_month) = 0, 'date', NULL), if(grouping(hour_of_day) = 0, 'time', NULL),
           if(grouping(customer_id) = 0, 'customer', NULL), if(grouping(method_id) = 0, 'method', NULL)
       ), ''), 'total') AS grouped_by,
       report_month, hour_of_day, customer_id, method_id,
       count(order_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
       count(*) FILTER (status_id = 1) AS received, count(*) FILTER (status_id = 4) AS delivered,
       count(*) FILTER (status_id = 5) AS cancelled, count(*) FILTER (status_id = 6) AS returned
FROM fact
GROUP BY CUBE (report_month, hour_of_day, customer_id, method_id)
HAVING count(*) > 0
