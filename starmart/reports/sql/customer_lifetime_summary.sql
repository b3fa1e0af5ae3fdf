SELECT *
FROM (
    SELECT customer_id, count(line_id) AS units, count(DISTINCT order_id) AS orders,
           count(DISTINCT book_id) AS books,
           coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
           min(order_date)::DATE AS first_order_day, max(order_date)::DATE AS last_order_day
    FROM buyers LEFT JOIN sale USING (customer_id) GROUP BY ALL
)
JOIN (
    SELECT customer_id, count(day[1]) AS received, count(day[4]) AS delivered,
           count(day[5]) AS cancelled, count(day[6]) AS returned
    FROM buyers LEFT JOIN life_cycle USING (customer_id) GROUP BY ALL
) USING (customer_id)
