SELECT buyers.*, address_id, street_number, street_name, city, country_name, address_status
FROM link JOIN buyers USING (customer_id) JOIN places USING (address_id)
