SELECT book_id, strftime(publication_date, '%Y%m%d')::INT AS date_key,
       if(publication_date IS NULL, NULL, 0) AS time_key,
       coalesce(year(publication_date) BETWEEN 2022 AND 2025, false) AS in_calendar
FROM book
