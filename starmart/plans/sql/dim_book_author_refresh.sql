-- Everything but the times of the loads.
WITH earlier AS (
    SELECT book_id, author_id, weight AS previous_weight
    FROM (SELECT book_id, author_id, count(*) OVER (PARTITION BY book_id) AS authors
          FROM usable_credit WHERE recorded_at < '2025-07-01' GROUP BY book_id, author_id)
    JOIN weight USING (authors)
)
SELECT row_number() OVER (ORDER BY previous_weight IS NULL, book_id, author_id) AS book_author_pk,
       book_id AS book_bk, author_id AS author_bk, weight AS weighting_factor, previous_weight,
       CASE WHEN previous_weight IS NULL THEN 'inserted'
            WHEN previous_weight <> weight THEN 'updated' ELSE 'unchanged' END AS outcome
FROM bridge LEFT JOIN earlier USING (book_id, author_id)
