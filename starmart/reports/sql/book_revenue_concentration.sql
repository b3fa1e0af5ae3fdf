SELECT book_id, row_number() OVER ranking AS place, units, item_revenue,
       (sum(item_revenue) OVER ranking)::DECIMAL(20, 2) AS cumulative_revenue,
       cumulative_revenue / nullif(sum(item_revenue) OVER (), 0) AS cumulative_share
FROM (SELECT book_id, count(line_id) AS units,
             coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_revenue
      FROM titles LEFT JOIN sale USING (book_id) GROUP BY ALL)
WINDOW ranking AS (ORDER BY item_revenue DESC, book_id)
