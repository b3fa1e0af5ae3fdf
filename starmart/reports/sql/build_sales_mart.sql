WITH line AS (SELECT * FROM sale_of_any_date WHERE order_year BETWEEN 2022 AND 2026),
credited AS (
    SELECT 'book' AS subject, book_id AS subject_id, line.* FROM line
    UNION ALL SELECT 'author', author_id, line.* FROM line JOIN bridge USING (book_id)
    UNION ALL SELECT 'language', language_id, line.* FROM line JOIN titles USING (book_id)
    UNION ALL SELECT 'publisher', publisher_id, line.* FROM line JOIN titles USING (book_id)
)
SELECT subject, subject_id, grain, date_trunc(grain, order_date)::DATE AS period_start,
       count(*) AS units, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(20, 2) AS item_revenue,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM credited, unnest(['day', 'month', 'quarter', 'year']) AS grains (grain)
GROUP BY ALL
