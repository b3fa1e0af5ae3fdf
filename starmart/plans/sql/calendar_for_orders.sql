WITH days AS (
    SELECT unnest(generate_series(least(min(order_date)::DATE, DATE '2022-01-01'),
                                  greatest(max(order_date)::DATE, DATE '2025-12-31'),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM cust_order
)
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS order_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
       isodow(d)::INT AS iso_weekday, count(order_id) AS orders
FROM days LEFT JOIN cust_order ON cust_order.order_date::DATE = d
GROUP BY d
