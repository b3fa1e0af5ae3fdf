-- Each customer keeps taking the lowest label among their neighbours until none is lower.
WITH RECURSIVE labelled (customer_id, household_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM buyers
    UNION ALL
    SELECT there.customer_id, min(news.household_id)
    FROM (SELECT address_id, min(household_id) AS household_id
          FROM labelled JOIN link USING (customer_id) GROUP BY address_id) news
    JOIN link there USING (address_id)
    JOIN recurring.labelled known ON known.customer_id = there.customer_id
    WHERE news.household_id < known.household_id
    GROUP BY there.customer_id
)
SELECT customer_id, household_id, members, addresses
FROM labelled
JOIN (SELECT household_id, count(DISTINCT customer_id) AS members,
             count(DISTINCT address_id) AS addresses
      FROM labelled LEFT JOIN link USING (customer_id) GROUP BY ALL) USING (household_id)
