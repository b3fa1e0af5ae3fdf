SELECT CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
            WHEN order_year IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       order_year, q AS quarter_of_year, m AS month_of_year,
       count(line_id) AS units, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_revenue,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, quarter(order_date)::INT AS q, month(order_date)::INT AS m FROM sale)
GROUP BY ROLLUP (order_year, q, m)
