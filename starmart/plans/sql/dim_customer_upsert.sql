SELECT row_number() OVER (ORDER BY was.customer_id IS NULL, now.customer_id) AS customer_pk,
       now.customer_id AS customer_bk, now.* EXCLUDE (customer_id),
       CASE WHEN was.customer_id IS NULL THEN 'inserted'
            WHEN now IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END AS outcome
FROM buyers_now now
LEFT JOIN buyers was ON was.customer_id = now.customer_id
