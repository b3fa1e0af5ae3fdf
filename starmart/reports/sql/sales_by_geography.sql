SELECT CASE WHEN city IS NOT NULL THEN 'city' WHEN country_id IS NOT NULL THEN 'country'
            ELSE 'total' END AS grain,
       country_id, country_name, city,
       count(line_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_revenue,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
       sum(total_price) / nullif((SELECT sum(total_price) FROM sale), 0) AS revenue_share
FROM sale JOIN places USING (address_id)
GROUP BY GROUPING SETS ((country_id, country_name, city), (country_id, country_name), ())
