SELECT o.order_id,
       CASE WHEN buyers.customer_id IS NULL THEN 'no_customer'
            WHEN methods.method_id IS NULL THEN 'no_ship_method'
            WHEN EXISTS (FROM order_history h WHERE h.order_id = o.order_id AND status_id = 1)
                THEN 'no_date'
            ELSE 'never_received' END AS reason,
       (SELECT count(*) FROM usable_event e WHERE e.order_id = o.order_id AND status_id > 1)
           AS waiting_events
FROM cust_order o
ANTI JOIN life_cycle USING (order_id)
LEFT JOIN buyers ON buyers.customer_id = o.customer_id
LEFT JOIN methods ON methods.method_id = o.shipping_method_id
