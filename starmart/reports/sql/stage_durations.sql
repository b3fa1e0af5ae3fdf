SELECT method_id, from_status, to_status, count(*) AS orders,
       count(*) FILTER (taken < 0) AS reversed_orders,
       avg(taken) AS mean_seconds, quantile_cont(taken, 0.5) AS median_seconds
FROM (
    SELECT a.method_id, from_status, to_status, datediff('second', a.moment, b.moment) AS taken
    FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 6), (1, 5)) AS stage (from_status, to_status)
    JOIN milestone a ON a.status_id = from_status
    JOIN milestone b ON b.status_id = to_status AND b.order_id = a.order_id
)
GROUP BY ALL
