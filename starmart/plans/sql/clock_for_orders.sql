SELECT s::INT AS time_sk, t::TEXT AS order_time, hour(t)::INT AS hour, minute(t)::INT AS minute,
       second(t)::INT AS second, count(order_id) AS orders
FROM (SELECT s, TIME '00:00:00' + to_seconds(s) AS t FROM range(86400) AS seconds (s))
LEFT JOIN cust_order ON floor(epoch(order_date::TIME) + 0.5)::INT % 86400 = s
GROUP BY s, t
