WITH bottles AS (
    SELECT
        nullif(regexp_replace(
            regexp_replace(COLUMNS(['winery', 'url', 'website', 'vintage']),
                '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), ''),
        nullif(try_cast(regexp_extract(
            replace(regexp_replace(price, '[\s\pZ\x0B\x85]|€', '', 'g'), ',', '.'),
                '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS amount
    FROM crawled_bottles
), spelled AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY winery) AS uses,
        try_cast(regexp_extract(vintage, '^[0-9]{4}$') AS INTEGER) AS vintage_year
    FROM bottles
    WHERE winery IS NOT NULL
)
SELECT
    lower(winery) AS winery_key,
    first(winery ORDER BY uses DESC, winery) AS usual_name,
    count(*) AS sightings,
    count(DISTINCT url) AS products,
    CAST(count(DISTINCT website) AS INTEGER) AS shops,
    min(vintage_year) AS oldest,
    max(vintage_year) AS youngest,
    (quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5)) / 2 AS median_price
FROM spelled
GROUP BY winery_key
