WITH reached AS (
    SELECT order_id, status_id, min(date_key) AS date_key
    FROM logged_event SEMI JOIN trackable_order USING (order_id)
    WHERE year(status_date) BETWEEN 2022 AND 2026
    GROUP BY order_id, status_id
    QUALIFY min(status_id) OVER (PARTITION BY order_id) = 1
)
SELECT date_sk,
       (SELECT count(*) FROM sale_of_any_date WHERE fk_date = date_sk) AS lines_added,
       (SELECT coalesce(sum(total_price), 0)::DECIMAL(20, 2)
        FROM sale_of_any_date WHERE fk_date = date_sk) AS revenue_added,
       (SELECT count(*) FROM reached WHERE date_key = date_sk AND status_id = 1) AS orders_opened,
       (SELECT count(*) FROM reached WHERE date_key = date_sk AND status_id > 1)
           AS milestones_filled
FROM (SELECT strftime(d, '%Y%m%d')::INT AS date_sk
      FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS days (d))
