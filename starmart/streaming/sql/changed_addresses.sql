-- Everything but the surrogate key, which depends on the order of arrival.
SELECT * RENAME (address_id AS address_bk) FROM places_now
