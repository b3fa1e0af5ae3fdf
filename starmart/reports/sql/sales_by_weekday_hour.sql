SELECT d::INT AS iso_weekday, h::INT AS hour_of_day,
       count(line_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_revenue,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT d, unnest(range(24)) AS h FROM range(1, 8) AS weekdays (d))
LEFT JOIN sale ON isodow(order_date) = d AND fk_time // 3600 = h
GROUP BY ALL
