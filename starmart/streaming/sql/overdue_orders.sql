SELECT order_id, started_at, deadline, max(status_id) AS status_id
FROM (SELECT order_id, min(recorded_at) AS started_at, started_at + INTERVAL 14 DAY AS deadline
      FROM order_history WHERE status_id = 1 GROUP BY order_id)
JOIN order_history USING (order_id)
WHERE recorded_at <= deadline AND status_id BETWEEN 1 AND 6
  AND deadline < (SELECT max(recorded_at) FROM order_history)
GROUP BY order_id, started_at, deadline
HAVING max(order_history.status_id) <= 3
