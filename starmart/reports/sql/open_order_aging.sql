SELECT order_id, customer_id, method_id, status_id, (DATE '2025-12-31' - day[1])::INT AS age_days,
       (DATE '2025-12-31' - list_max(map_values(day)))::INT AS idle_days
FROM life_cycle WHERE status_id <= 3
