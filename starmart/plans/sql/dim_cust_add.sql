SELECT row_number() OVER (ORDER BY customer_id, address_id) AS cust_add_pk,
       * RENAME (status_id AS status_id_bk)
FROM link
