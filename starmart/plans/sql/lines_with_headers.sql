SELECT DISTINCT order_id, line_id, book_id, price, cust_order.* EXCLUDE (order_id)
FROM order_line JOIN cust_order USING (order_id)
