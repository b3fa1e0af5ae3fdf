SELECT row_number() OVER (ORDER BY address_id) AS address_pk, * RENAME (address_id AS address_bk)
FROM places
