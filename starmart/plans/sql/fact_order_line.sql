SELECT row_number() OVER (ORDER BY order_month, order_id, line_id) AS sales_order_pk,
       line_id AS order_line_bk, order_id AS order_id_bk, book_id AS book_id_bk,
       customer_id AS customer_bk, address_id AS address_bk, method_id AS method_id_bk,
       fk_date, fk_time, cost AS ship_method_cost, price, 1::SMALLINT AS qty, total_price
FROM sale
