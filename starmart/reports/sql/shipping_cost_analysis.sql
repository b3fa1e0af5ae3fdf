SELECT method_id, method_name, order_year, count(DISTINCT order_id) AS orders, count(*) AS units,
       sum(price)::DECIMAL(20, 2) AS item_revenue, sum(cost)::DECIMAL(20, 2) AS shipping_on_lines,
       (count(DISTINCT order_id) * min(cost))::DECIMAL(20, 2) AS shipping_on_orders,
       shipping_on_orders / nullif(item_revenue, 0) AS shipping_ratio
FROM sale JOIN methods USING (method_id, cost)
GROUP BY method_id, method_name, order_year
