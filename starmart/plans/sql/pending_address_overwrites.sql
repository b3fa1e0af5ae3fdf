SELECT * RENAME (address_id AS address_bk),
       address_id NOT IN (SELECT address_id FROM places) AS is_new
FROM (FROM places_now EXCEPT FROM places)
