SELECT year(day[1])::INT AS received_year, step AS status_id, status_name,
       count(day[step]) AS orders, count(day[step]) / count(*) AS share_of_received
FROM (SELECT day, unnest([1, 2, 3, 4, 5, 6]) AS step FROM life_cycle)
JOIN status ON status.status_id = step
GROUP BY ALL
