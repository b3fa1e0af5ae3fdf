SELECT customer_id AS customer_bk, first_name, last_name, email FROM store_customer
