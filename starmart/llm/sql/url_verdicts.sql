-- The columns that the explicit rules decide.
WITH rules (verdict, domain, prefix) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p
    FROM pages
), located AS (
    SELECT page_id, p.path AS path,
           translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM located
LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
