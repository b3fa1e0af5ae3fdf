SELECT order_id, fk_customer, fk_shipping_method
FROM trackable_order
JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS fk_customer FROM buyers)
    USING (customer_id)
JOIN (SELECT method_id, row_number() OVER (ORDER BY method_id) AS fk_shipping_method FROM methods)
    USING (method_id)
