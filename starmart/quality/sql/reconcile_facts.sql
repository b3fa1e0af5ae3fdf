SELECT order_id,
       CASE WHEN date_key[1] IS NULL THEN 'lines_only' WHEN fk_date IS NULL THEN 'life_cycle_only'
            ELSE 'date_differs' END AS finding,
       fk_date AS line_date, date_key[1] AS received_date, count(line_id) AS units
FROM sale FULL JOIN life_cycle USING (order_id)
WHERE fk_date IS DISTINCT FROM date_key[1]
GROUP BY ALL
