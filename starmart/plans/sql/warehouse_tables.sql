-- The warehouse derived from the source tables. This clause heads every other statement.
WITH
status (status_id, status_name) AS (
    VALUES (1, 'Order Received'), (2, 'Pending'), (3, 'Delivery In Progress'),
           (4, 'Delivered'), (5, 'Cancelled'), (6, 'Returned')
),
calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d')::INT AS date_sk
    FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days (d)
),

-- Every version of a master row: the table's own, without a change_id, and the logged ones.
version AS (
    SELECT * FROM source_change
    UNION ALL BY NAME SELECT 'shipping_method' AS source_table, * FROM shipping_method
    UNION ALL BY NAME SELECT 'address' AS source_table, * FROM address
    UNION ALL BY NAME SELECT 'store_customer' AS source_table, * FROM store_customer
    UNION ALL BY NAME SELECT 'author' AS source_table, * FROM author
    UNION ALL BY NAME SELECT 'book' AS source_table, * FROM book
),
method_version AS (
    SELECT changed_at, change_id, method_id, method_name, cost
    FROM version
    WHERE source_table = 'shipping_method' AND method_id IS NOT NULL
      AND length(method_name) <= 100 AND cost IS NOT NULL
),
address_version AS (
    SELECT changed_at, change_id, address_id, street_number, street_name, city, country_id,
           entry_name AS country_name
    FROM version
    JOIN lookup_entry ON list_name = 'country' AND entry_id = country_id
    WHERE source_table = 'address' AND address_id IS NOT NULL
      AND length(street_number) <= 20 AND length(street_name) <= 150
      AND length(city) <= 100 AND length(entry_name) <= 100
),
customer_version AS (
    SELECT changed_at, change_id, customer_id, first_name, last_name, email
    FROM version
    WHERE source_table = 'store_customer' AND customer_id IS NOT NULL
      AND length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 200
),
author_version AS (
    SELECT changed_at, change_id, author_id, author_name
    FROM version
    WHERE source_table = 'author' AND author_id IS NOT NULL AND length(author_name) <= 200
),
book_version AS (
    SELECT changed_at, change_id, book_id, title, isbn13, language_id,
           rpad(l.entry_code, 8, ' ') AS language_code, l.entry_name AS language_name,
           num_pages, publication_date, publisher_id, p.entry_name AS publisher_name
    FROM version
    JOIN lookup_entry l ON l.list_name = 'book_language' AND l.entry_id = language_id
    JOIN lookup_entry p ON p.list_name = 'publisher' AND p.entry_id = publisher_id
    WHERE source_table = 'book' AND book_id IS NOT NULL
      AND length(title) <= 500 AND coalesce(length(isbn13), 0) <= 20
      AND length(l.entry_code) <= 8 AND length(l.entry_name) <= 100
      AND length(p.entry_name) <= 200
),

-- The master dimensions after a first load.
methods AS (SELECT * EXCLUDE (changed_at, change_id) FROM method_version WHERE change_id IS NULL),
places AS (SELECT * EXCLUDE (changed_at, change_id) FROM address_version WHERE change_id IS NULL),
buyers AS (SELECT * EXCLUDE (changed_at, change_id) FROM customer_version WHERE change_id IS NULL),
writers AS (SELECT * EXCLUDE (changed_at, change_id) FROM author_version WHERE change_id IS NULL),
titles AS (SELECT * EXCLUDE (changed_at, change_id) FROM book_version WHERE change_id IS NULL),

-- The same after the logged changes.
methods_now AS (
    SELECT DISTINCT ON (method_id) * EXCLUDE (changed_at, change_id)
    FROM method_version ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
places_now AS (
    SELECT DISTINCT ON (address_id) * EXCLUDE (changed_at, change_id)
    FROM address_version ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
buyers_now AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (changed_at, change_id)
    FROM customer_version ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
writers_now AS (
    SELECT DISTINCT ON (author_id) * EXCLUDE (changed_at, change_id)
    FROM author_version ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
titles_now AS (
    SELECT DISTINCT ON (book_id) * EXCLUDE (changed_at, change_id)
    FROM book_version ORDER BY changed_at DESC NULLS LAST, change_id DESC
),

-- The master rows that a first load rejects.
rejected_master AS (
    -- Concatenation gives null exactly if one of the required values is null.
    SELECT table_name, business_key,
           CASE WHEN unresolved THEN 'missing_lookup' WHEN required IS NULL THEN 'null_value'
                ELSE 'too_long' END AS reason
    FROM (
        SELECT 'dim_ship_method', method_id, false, method_name || cost
        FROM shipping_method ANTI JOIN methods USING (method_id)
        UNION ALL
        SELECT 'dim_customer', customer_id, false, first_name || last_name || email
        FROM store_customer ANTI JOIN buyers USING (customer_id)
        UNION ALL
        SELECT 'dim_author', author_id, false, author_name
        FROM author ANTI JOIN writers USING (author_id)
        UNION ALL
        SELECT 'dim_address', address_id, entry_id IS NULL,
               street_number || street_name || city || entry_name
        FROM address ANTI JOIN places USING (address_id)
        LEFT JOIN lookup_entry ON list_name = 'country' AND entry_id = country_id
        UNION ALL
        SELECT 'dim_book', book_id, l.entry_id IS NULL OR p.entry_id IS NULL,
               title || l.entry_code || l.entry_name || p.entry_name
        FROM book ANTI JOIN titles USING (book_id)
        LEFT JOIN lookup_entry l ON l.list_name = 'book_language' AND l.entry_id = language_id
        LEFT JOIN lookup_entry p ON p.list_name = 'publisher' AND p.entry_id = publisher_id
    ) AS rejected (table_name, business_key, unresolved, required)
),

-- The link between customers and addresses.
named_record AS (
    SELECT customer_address.*, entry_name AS address_status
    FROM customer_address
    JOIN lookup_entry ON list_name = 'address_status' AND entry_id = status_id
    WHERE length(entry_name) <= 50
),
usable_record AS (
    SELECT * FROM named_record
    SEMI JOIN buyers USING (customer_id) SEMI JOIN places USING (address_id)
),
link AS (
    SELECT DISTINCT ON (customer_id, address_id) * EXCLUDE (recorded_at)
    FROM usable_record ORDER BY recorded_at DESC, status_id DESC
),

-- The bridge. Weights are rounded half up twice, in whole ten-thousandths and hundredths.
weight AS (
    SELECT authors,
           ((((20000 + authors) // (2 * authors)) + 50) // 100 * 0.01)::DECIMAL(3, 2) AS weight
    FROM (SELECT row_number() OVER () AS authors FROM book_author)
),
usable_credit AS (
    SELECT * FROM book_author SEMI JOIN titles USING (book_id) SEMI JOIN writers USING (author_id)
),
bridge AS (
    SELECT *
    FROM (SELECT book_id, author_id, count(*) OVER (PARTITION BY book_id) AS authors
          FROM usable_credit GROUP BY book_id, author_id)
    JOIN weight USING (authors)
),

-- The sales fact, first with lines of any date.
headed_line AS (
    SELECT *, year(order_date)::INT AS order_year,
           strftime(order_date, '%Y%m')::INT AS order_month,
           strftime(order_date, '%Y%m%d')::INT AS fk_date,
           ((datediff('us', order_date::DATE::TIMESTAMP, order_date) + 500000)
               // 1000000 % 86400)::INT AS fk_time
    FROM (SELECT DISTINCT * FROM order_line)
    JOIN (SELECT * RENAME (shipping_method_id AS method_id, dest_address_id AS address_id)
          FROM cust_order) USING (order_id)
),
sale_of_any_date AS (
    SELECT headed_line.*, cost, (price + cost)::DECIMAL(10, 2) AS total_price
    FROM headed_line
    JOIN methods USING (method_id)
    SEMI JOIN titles USING (book_id)
    SEMI JOIN buyers USING (customer_id)
    SEMI JOIN places USING (address_id)
    WHERE abs(price + cost) < 100000000
),
sale AS (SELECT * FROM sale_of_any_date WHERE order_year BETWEEN 2022 AND 2025),

-- The order snapshot: one row per reached milestone, then one row per order.
logged_event AS (
    SELECT *, strftime(status_date, '%Y%m%d')::INT AS date_key,
           ((datediff('us', status_date::DATE::TIMESTAMP, status_date) + 500000)
               // 1000000 % 86400)::INT AS time_key
    FROM (SELECT DISTINCT * FROM order_history)
    WHERE order_id IS NOT NULL AND status_date IS NOT NULL AND status_id BETWEEN 1 AND 6
),
usable_event AS (SELECT * FROM logged_event WHERE year(status_date) BETWEEN 2022 AND 2025),
trackable_order AS (
    SELECT order_id, customer_id, method_id
    FROM cust_order
    JOIN methods ON method_id = shipping_method_id
    SEMI JOIN buyers USING (customer_id)
),
milestone AS (
    SELECT DISTINCT ON (order_id, status_id)
           trackable_order.*, status_id, date_key, time_key, status_date::DATE AS day,
           status_date::DATE + to_seconds(time_key) AS moment
    FROM usable_event
    JOIN trackable_order USING (order_id)
    WHERE order_id IN (SELECT order_id FROM usable_event WHERE status_id = 1)
    ORDER BY status_date
),
life_cycle AS (
    SELECT order_id, customer_id, method_id,
           map(list(status_id), list(date_key)) AS date_key,
           map(list(status_id), list(time_key)) AS time_key,
           map(list(status_id), list(day)) AS day,
           map(list(status_id), list(moment)) AS moment,
           max(status_id) AS status_id
    FROM milestone GROUP BY ALL
)
