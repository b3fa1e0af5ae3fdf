SELECT book_id, count(*) AS units,
       count(*) FILTER (day[5] IS NOT NULL AND day[6] IS NULL) AS cancelled_units,
       count(day[6]) AS returned_units, sum(price)::DECIMAL(20, 2) AS item_revenue,
       sum(if(day[5] IS NULL AND day[6] IS NULL, price, 0))::DECIMAL(20, 2) AS net_revenue,
       returned_units / units AS return_rate
FROM sale LEFT JOIN life_cycle USING (order_id)
GROUP BY book_id
