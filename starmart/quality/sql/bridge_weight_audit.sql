SELECT author_count, count(DISTINCT book_id) AS books, weight_sum,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue,
       (total_revenue * weight_sum)::DECIMAL(24, 4) AS attributed_revenue,
       (attributed_revenue - total_revenue)::DECIMAL(24, 4) AS revenue_gap
FROM (SELECT book_id, count(author_id)::INT AS author_count,
             coalesce(sum(weight), 0)::DECIMAL(10, 2) AS weight_sum
      FROM titles LEFT JOIN bridge USING (book_id) GROUP BY ALL)
LEFT JOIN sale USING (book_id)
GROUP BY author_count, weight_sum
