WITH first_run AS (SELECT *, 1 AS load_run FROM sale WHERE order_date < '2025-07-01'),
second_run AS (
    SELECT headed_line.*, cost, (price + cost)::DECIMAL(10, 2) AS total_price, 2 AS load_run
    FROM headed_line
    JOIN methods_now USING (method_id)
    SEMI JOIN titles_now USING (book_id)
    SEMI JOIN buyers_now USING (customer_id)
    SEMI JOIN places_now USING (address_id)
    ANTI JOIN first_run USING (line_id)
    WHERE abs(price + cost) < 100000000 AND order_year BETWEEN 2022 AND 2025
)
SELECT row_number() OVER (ORDER BY load_run, order_month, order_id, line_id) AS sales_order_pk,
       line_id AS order_line_bk, order_id AS order_id_bk, method_id AS method_id_bk, fk_date,
       price, cost AS ship_method_cost, total_price, load_run
FROM (FROM first_run UNION ALL BY NAME FROM second_run)
