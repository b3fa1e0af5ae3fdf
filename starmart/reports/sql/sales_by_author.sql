SELECT author_id, author_name, order_year,
       count(*) AS units, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(20, 2) AS item_revenue, sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM sale JOIN bridge USING (book_id) JOIN writers USING (author_id)
GROUP BY ALL
