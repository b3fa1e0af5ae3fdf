SELECT customer_id, min(customer_id) OVER person AS first_customer_id,
       count(*) OVER person AS accounts
FROM buyers
WHERE trim(email, ' ') != ''
WINDOW person AS (PARTITION BY lower(trim(email, ' ')))
QUALIFY accounts > 1
