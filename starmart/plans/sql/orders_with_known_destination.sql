SELECT dest_address_id, * EXCLUDE (dest_address_id)
FROM cust_order WHERE dest_address_id IN (SELECT address_id FROM places)
