WITH line AS (
    SELECT total_price, titles.publisher_id AS was, titles_now.publisher_id AS now,
           unnest(list_distinct([titles.publisher_id, titles_now.publisher_id])) AS concerned
    FROM sale JOIN titles USING (book_id) JOIN titles_now USING (book_id)
)
SELECT concerned AS publisher_id,
       sum(if(was = concerned, total_price, 0))::DECIMAL(20, 2) AS revenue_before,
       sum(if(now <> concerned, total_price, 0))::DECIMAL(20, 2) AS moved_out,
       sum(if(was <> concerned, total_price, 0))::DECIMAL(20, 2) AS moved_in,
       sum(if(now = concerned, total_price, 0))::DECIMAL(20, 2) AS revenue_after
FROM line GROUP BY ALL
