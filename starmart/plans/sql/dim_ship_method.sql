SELECT row_number() OVER (ORDER BY method_id) AS method_key_pk, * RENAME (method_id AS method_id_bk)
FROM methods
