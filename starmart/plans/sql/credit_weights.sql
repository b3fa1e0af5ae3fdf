SELECT book_id, author_id, authors, weight AS weighting_factor
FROM (SELECT book_id, author_id, count(*) OVER (PARTITION BY book_id) AS authors
      FROM book_author GROUP BY book_id, author_id)
JOIN weight USING (authors)
