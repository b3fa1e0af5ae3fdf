SELECT *, if(table_name = 'dim_ship_method', (SELECT count(*) FROM methods), 0) AS row_count
FROM (
    VALUES ('dim_date', 'date_sk', 0), ('dim_time', 'time_sk', 0),
           ('dim_ship_method', 'method_key_pk', 0), ('dim_address', 'address_pk', 0),
           ('dim_customer', 'customer_pk', 0), ('dim_cust_add', 'cust_add_pk', 2),
           ('dim_author', 'author_pk', 0), ('dim_book', 'book_key_pk', 0),
           ('dim_book_author', 'book_author_pk', 2), ('fact_order_line', 'sales_order_pk', 6),
           ('fact_order_life_cycle', 'order_pk', 14)
) AS declared (table_name, primary_key, foreign_keys)
