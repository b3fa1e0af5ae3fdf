SELECT coalesce(strftime(order_date, '%Y%m')::INT, 0) AS order_month,
       sum(deliveries)::BIGINT AS source_rows, sum(deliveries - 1)::BIGINT AS copy_rows,
       count(*) FILTER (loaded) AS loaded_lines, count(*) FILTER (NOT loaded) AS rejected_lines,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS source_price,
       coalesce(sum(price) FILTER (loaded), 0)::DECIMAL(20, 2) AS loaded_price,
       coalesce(sum(price) FILTER (NOT loaded), 0)::DECIMAL(20, 2) AS rejected_price
FROM (SELECT *, line_id IN (SELECT line_id FROM sale) AS loaded
      FROM (SELECT *, count(*) AS deliveries FROM order_line GROUP BY ALL))
LEFT JOIN cust_order USING (order_id)
GROUP BY ALL
