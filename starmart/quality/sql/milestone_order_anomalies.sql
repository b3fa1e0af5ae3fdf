SELECT order_id, 'out_of_order' AS anomaly, method_id
FROM milestone a JOIN milestone b USING (order_id, method_id)
WHERE a.status_id < b.status_id AND b.moment < a.moment
  AND a.status_id <> 5 AND (b.status_id <> 5 OR a.status_id = 1)
UNION
SELECT order_id, 'cancelled_and_delivered', method_id
FROM life_cycle WHERE day[4] IS NOT NULL AND day[5] IS NOT NULL
UNION
SELECT order_id, 'returned_undelivered', method_id
FROM life_cycle WHERE day[6] IS NOT NULL AND day[4] IS NULL
