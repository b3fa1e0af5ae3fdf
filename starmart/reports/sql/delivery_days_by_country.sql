SELECT *, sum(orders) OVER (lane ORDER BY delivery_days) / sum(orders) OVER lane AS cumulative_share
FROM (
    SELECT country_id, method_id, (day[4] - day[1])::INT AS delivery_days, count(*) AS orders
    FROM life_cycle
    JOIN (SELECT DISTINCT order_id, address_id FROM sale) USING (order_id)
    JOIN places USING (address_id)
    WHERE day[4] IS NOT NULL
    GROUP BY ALL
)
WINDOW lane AS (PARTITION BY country_id, method_id)
