SELECT book_id AS book_id_bk, entry_code AS language_code,
       entry_code || repeat(' ', 8 - length(entry_code)) AS padded_code
FROM book JOIN lookup_entry ON list_name = 'book_language' AND entry_id = language_id
WHERE publisher_id IN (SELECT entry_id FROM lookup_entry WHERE list_name = 'publisher')
