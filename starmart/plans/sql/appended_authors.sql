SELECT row_number() OVER (ORDER BY outcome DESC, author_id) AS author_pk,
       * RENAME (author_id AS author_bk)
FROM (SELECT *, 'unchanged' AS outcome FROM writers
      UNION ALL
      SELECT *, 'inserted' FROM writers_now ANTI JOIN writers USING (author_id))
