WITH lists AS (
    SELECT response_id, fetched_at,
        json_extract(if(json_valid(body), body, NULL), '$.explore_vintage.matches[*]') AS listed
    FROM explore_responses
    WHERE http_status = 200
), matches AS (
    SELECT response_id, fetched_at, generate_subscripts(listed, 1) AS place, unnest(listed) AS found FROM lists
), vintages AS (
    SELECT
        try_cast(found ->> '$.vintage.id' AS BIGINT) AS vintage_id,
        found ->> '$.vintage.wine.region.country.name' AS country,
        found ->> '$.vintage.wine.region.name' AS region,
        found ->> '$.vintage.name' AS name,
        try_cast(found ->> '$.vintage.statistics.ratings_average' AS DOUBLE) AS rating,
        try_cast(found ->> '$.price.amount' AS DOUBLE) AS price
    FROM matches
    QUALIFY row_number() OVER (PARTITION BY vintage_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), qualified AS (
    SELECT *, count(*) OVER (PARTITION BY country, region) AS rivals
    FROM vintages
    WHERE vintage_id IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL AND rating > 0 AND price > 0
)
SELECT *
FROM qualified AS mine
WHERE NOT EXISTS (
    SELECT 1
    FROM qualified AS other
    WHERE other.country = mine.country AND other.region = mine.region
        AND other.rating >= mine.rating AND other.price <= mine.price
        AND (other.rating > mine.rating OR other.price < mine.price)
)
