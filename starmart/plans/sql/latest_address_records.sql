SELECT DISTINCT ON (customer_id) customer_id, recorded_at, address_id, status_id
FROM customer_address ORDER BY recorded_at DESC, address_id DESC, status_id DESC NULLS LAST
