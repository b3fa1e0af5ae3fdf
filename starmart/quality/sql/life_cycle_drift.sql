WITH early AS (SELECT * FROM usable_event WHERE recorded_at < '2025-07-01'),
kept AS (
    SELECT DISTINCT ON (order_id, status_id) * FROM early
    WHERE order_id IN (SELECT order_id FROM early WHERE status_id = 1)
    ORDER BY status_date
)
SELECT order_id, status_id, kept.date_key AS stored_date, kept.time_key AS stored_time,
       milestone.date_key AS rebuilt_date, milestone.time_key AS rebuilt_time
FROM kept JOIN milestone USING (order_id, status_id)
WHERE stored_date <> rebuilt_date OR stored_time <> rebuilt_time
