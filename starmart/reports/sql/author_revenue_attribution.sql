SELECT author_id, author_name, count(*) AS books,
       sum(revenue * weight)::DECIMAL(24, 4) AS weighted_revenue,
       sum(revenue / authors) AS exact_revenue
FROM (SELECT book_id, sum(total_price) AS revenue FROM sale GROUP BY book_id)
JOIN bridge USING (book_id)
JOIN writers USING (author_id)
GROUP BY ALL
