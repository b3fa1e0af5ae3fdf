SELECT order_year, status_id, address_status,
       count(*) AS units, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(20, 2) AS item_revenue, sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM sale LEFT JOIN link USING (customer_id, address_id)
GROUP BY ALL
