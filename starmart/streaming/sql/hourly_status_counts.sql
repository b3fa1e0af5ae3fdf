SELECT date_trunc('hour', status_date) AS hour_start, status_id, count(*) AS event_count,
       count(*) FILTER (recorded_at > status_date + INTERVAL 24 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM order_history)
WHERE status_id BETWEEN 1 AND 6 AND year(status_date) BETWEEN 2022 AND 2025
GROUP BY ALL
