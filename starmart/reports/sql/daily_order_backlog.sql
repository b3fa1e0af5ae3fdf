WITH span AS (
    SELECT method_id, date_key[1] AS opens, least(date_key[4], date_key[5], date_key[6]) AS ends,
           if(ends < opens, opens, ends) AS closes
    FROM life_cycle
)
SELECT method_id, date_sk, count(*) FILTER (opens = date_sk) AS opened,
       count(*) FILTER (closes = date_sk) AS closed,
       count(*) FILTER (opens <= date_sk AND (closes IS NULL OR closes > date_sk)) AS backlog
FROM (SELECT method_id, unnest((SELECT list(date_sk) FROM calendar)) AS date_sk FROM methods)
LEFT JOIN span USING (method_id)
GROUP BY ALL
