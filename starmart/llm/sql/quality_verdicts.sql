-- The counts and the base rules, which need no labels.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS ls
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(w))) AS start, unnest(w) AS word FROM split
), windows AS (
    SELECT doc_id, start, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS three
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY start) QUALIFY three[3] IS NOT NULL
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) steps (step) GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words,
       coalesce(list_sum(list_transform(w, lambda word: length(word))), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(ls) - len(list_distinct(ls)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
