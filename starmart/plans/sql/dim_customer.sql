SELECT row_number() OVER (ORDER BY customer_id) AS customer_pk,
       * RENAME (customer_id AS customer_bk),
       NULL::BIGINT AS address_id, NULL::BIGINT AS status_id, NULL::INT AS ssc
FROM buyers
