WITH lists AS (
    SELECT response_id, fetched_at,
        json_extract(if(json_valid(body), body, NULL), '$.explore_vintage.matches[*]') AS listed
    FROM explore_responses
    WHERE http_status = 200
), matches AS (
    SELECT response_id, fetched_at, generate_subscripts(listed, 1) AS place, unnest(listed) AS found FROM lists
), sightings AS (
    SELECT
        try_cast(found ->> '$.vintage.id' AS BIGINT) AS vintage_id,
        try_cast(found ->> '$.price.amount' AS DOUBLE) AS amount,
        fetched_at, response_id, place
    FROM matches
)
SELECT
    vintage_id,
    amount AS price,
    fetched_at AS seen_at,
    lead(amount) OVER backwards AS previous_price,
    min(amount) OVER (PARTITION BY vintage_id) AS lowest_price,
    count(*) OVER (PARTITION BY vintage_id) AS sightings
FROM sightings
WHERE vintage_id IS NOT NULL AND amount > 0
WINDOW backwards AS (PARTITION BY vintage_id ORDER BY fetched_at DESC, response_id DESC, place DESC)
QUALIFY row_number() OVER backwards = 1
