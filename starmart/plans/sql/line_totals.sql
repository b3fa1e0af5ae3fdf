SELECT line_id, price, cost, TRY_CAST(price + cost AS DECIMAL(10, 2)) AS total_price
FROM headed_line JOIN shipping_method USING (method_id)
