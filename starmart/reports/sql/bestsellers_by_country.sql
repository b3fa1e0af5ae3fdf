SELECT country_id, order_year,
       (row_number() OVER (market ORDER BY units DESC, book_id))::INT AS place,
       book_id, title, units, units / sum(units) OVER market AS unit_share
FROM (SELECT country_id, order_year, book_id, title, count(*) AS units
      FROM sale JOIN places USING (address_id) JOIN titles USING (book_id) GROUP BY ALL)
WINDOW market AS (PARTITION BY country_id, order_year)
QUALIFY place <= 10
