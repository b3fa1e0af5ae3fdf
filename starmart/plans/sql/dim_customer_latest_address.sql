SELECT row_number() OVER (ORDER BY customer_id) AS customer_pk, customer_id AS customer_bk,
       first_name, last_name, email, address_id, status_id, NULL::INT AS ssc
FROM buyers
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM usable_record
    ORDER BY recorded_at DESC, address_id DESC, status_id DESC
) USING (customer_id)
