WITH joined AS (SELECT customer_id, min(order_date) AS first_order FROM sale GROUP BY ALL),
member AS (
    SELECT *, strftime(first_order, '%Y%m')::INT AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM joined
)
SELECT cohort_month, datediff('month', first_order, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(price)::DECIMAL(20, 2) AS item_revenue
FROM sale JOIN member USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
