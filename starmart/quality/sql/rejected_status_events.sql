SELECT DISTINCT order_history.*,
       CASE WHEN cust_order.order_id IS NULL THEN 'no_order'
            WHEN status_name IS NULL THEN 'unknown_status'
            WHEN day IS NULL THEN 'no_date' END AS reason
FROM order_history
LEFT JOIN cust_order USING (order_id)
LEFT JOIN status USING (status_id)
LEFT JOIN calendar ON day = status_date::DATE
WHERE reason IS NOT NULL
