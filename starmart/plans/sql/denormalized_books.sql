SELECT book_id AS book_id_bk, book.* EXCLUDE (book_id), l.entry_code AS language_code,
       l.entry_name AS language_name, p.entry_name AS publisher_name
FROM book
JOIN lookup_entry l ON l.list_name = 'book_language' AND l.entry_id = language_id
JOIN lookup_entry p ON p.list_name = 'publisher' AND p.entry_id = publisher_id
