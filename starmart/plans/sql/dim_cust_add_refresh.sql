WITH earlier AS (
    SELECT DISTINCT ON (customer_id, address_id)
           customer_id, address_id, status_id AS previous_status_id
    FROM usable_record WHERE recorded_at < '2025-07-01'
    ORDER BY recorded_at DESC, status_id DESC
)
SELECT row_number() OVER (ORDER BY previous_status_id IS NULL, customer_id, address_id)
           AS cust_add_pk,
       customer_id, address_id, status_id AS status_id_bk, address_status, previous_status_id,
       CASE WHEN previous_status_id IS NULL THEN 'inserted'
            WHEN previous_status_id <> status_id THEN 'updated' ELSE 'unchanged' END AS outcome
FROM link LEFT JOIN earlier USING (customer_id, address_id)
