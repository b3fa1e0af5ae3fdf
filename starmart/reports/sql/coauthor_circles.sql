-- Each author keeps taking the lowest label among their co-authors until none is lower.
WITH RECURSIVE labelled (author_id, circle_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM bridge
    UNION ALL
    SELECT there.author_id, min(news.circle_id)
    FROM (SELECT book_id, min(circle_id) AS circle_id
          FROM labelled JOIN bridge USING (author_id) GROUP BY book_id) news
    JOIN bridge there USING (book_id)
    JOIN recurring.labelled known ON known.author_id = there.author_id
    WHERE news.circle_id < known.circle_id
    GROUP BY there.author_id
)
SELECT author_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_authors,
       circle_books, circle_revenue
FROM labelled
JOIN (SELECT circle_id, count(DISTINCT book_id) AS circle_books,
             coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS circle_revenue
      FROM (SELECT DISTINCT circle_id, book_id FROM labelled JOIN bridge USING (author_id))
      LEFT JOIN sale USING (book_id) GROUP BY ALL) USING (circle_id)
