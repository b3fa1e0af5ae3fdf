-- The words, and the places of the four most common notices.
WITH phrases (phrase, label) AS (VALUES
    ('gnu general public license', 'gpl'), ('apache license', 'apache'),
    ('cc by', 'cc-by'), ('mit license', 'mit')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM words
), found AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(four, phrase || ' ')
)
SELECT doc_id, len(w) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY ALL
