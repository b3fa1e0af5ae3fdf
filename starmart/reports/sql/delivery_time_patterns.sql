SELECT method_id, method_name, count(*) AS delivered_orders, min(taken) AS min_seconds,
       avg(taken) AS mean_seconds, quantile_cont(taken, 0.5) AS median_seconds,
       quantile_cont(taken, 0.9) AS p90_seconds, max(taken) AS max_seconds
FROM (SELECT method_id, datediff('second', moment[1], moment[4]) AS taken FROM life_cycle)
JOIN methods USING (method_id)
WHERE taken IS NOT NULL
GROUP BY ALL
