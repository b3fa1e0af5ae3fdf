SELECT * FROM cust_order
WHERE order_id NOT IN (
    SELECT order_id FROM usable_event JOIN trackable_order USING (order_id)
    WHERE status_id = 1 AND recorded_at < '2025-07-01'
)
