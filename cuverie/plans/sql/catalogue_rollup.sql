WITH offers AS (
    SELECT
        website,
        lower(nullif(regexp_replace(
            regexp_replace(COLUMNS(['color', 'appellation', 'winery']), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), '')),
        nullif(try_cast(regexp_extract(
            replace(regexp_replace(price, '[\s\pZ\x0B\x85]|€', '', 'g'), ',', '.'),
                '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS amount
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY website, url)
)
SELECT
    CAST(3 - grouping(website) - grouping(color) - grouping(appellation) AS INTEGER) AS depth,
    website, color, appellation,
    count(*) AS offers,
    count(DISTINCT winery) AS wineries,
    count(amount) AS priced,
    avg(amount) AS mean_price,
    max(amount) AS max_price
FROM offers
GROUP BY ROLLUP (website, color, appellation)
