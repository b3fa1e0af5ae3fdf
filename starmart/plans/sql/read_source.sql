SELECT order_id, order_date, customer_id, shipping_method_id, dest_address_id FROM cust_order
