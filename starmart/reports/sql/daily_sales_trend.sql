WITH placed AS (
    SELECT country_id, fk_date AS date_sk, price FROM sale JOIN places USING (address_id)
),
daily AS (
    SELECT country_id, date_sk, coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_revenue
    FROM (SELECT country_id, unnest((SELECT list(date_sk) FROM calendar)) AS date_sk
          FROM (SELECT DISTINCT country_id FROM placed))
    LEFT JOIN placed USING (country_id, date_sk)
    GROUP BY ALL
)
SELECT *,
       (sum(item_revenue) OVER (PARTITION BY country_id ORDER BY date_sk ROWS 27 PRECEDING))
           ::DECIMAL(20, 2) AS revenue_28_days,
       (sum(item_revenue) OVER (PARTITION BY country_id, date_sk // 10000 ORDER BY date_sk))
           ::DECIMAL(20, 2) AS revenue_year_to_date,
       lag(item_revenue, 364) OVER (PARTITION BY country_id ORDER BY date_sk) AS revenue_year_before
FROM daily
