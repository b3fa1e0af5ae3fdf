WITH turn AS (
    SELECT * FROM logged_event
    QUALIFY status_id IS DISTINCT FROM
            lag(status_id) OVER (PARTITION BY order_id ORDER BY status_date, status_id)
)
SELECT status_path, count(*) AS orders, count(*) / sum(count(*)) OVER () AS order_share
FROM (SELECT string_agg(status_id, '>' ORDER BY status_date, status_id) AS status_path
      FROM turn GROUP BY order_id)
GROUP BY status_path
