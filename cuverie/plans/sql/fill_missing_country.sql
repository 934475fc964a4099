WITH bottles AS (
    SELECT
        id,
        nullif(regexp_replace(
            regexp_replace(COLUMNS(['region', 'country']), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), '')
    FROM crawled_bottles
    WHERE website = 'boutique'
), winners AS (
    SELECT lower(region) AS area, country AS winner, count(*) / sum(count(*)) OVER (PARTITION BY lower(region)) AS part
    FROM bottles
    WHERE region IS NOT NULL AND country IS NOT NULL
    GROUP BY lower(region), country
    QUALIFY row_number() OVER (PARTITION BY lower(region) ORDER BY count(*) DESC, country) = 1
)
SELECT
    id,
    region,
    coalesce(bottles.country, winner) AS country,
    CASE WHEN bottles.country IS NOT NULL THEN 'given' WHEN winner IS NOT NULL THEN 'inferred'
        ELSE 'unknown' END AS source,
    CASE WHEN bottles.country IS NULL THEN part END AS support
FROM bottles LEFT JOIN winners ON lower(region) = area
