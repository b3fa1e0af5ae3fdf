SELECT book_id, title, isbn13,
       count(*) AS units, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(20, 2) AS item_revenue, sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM sale JOIN titles USING (book_id)
GROUP BY ALL
