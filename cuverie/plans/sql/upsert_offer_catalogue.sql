WITH sightings AS (
    SELECT
        id, website, url,
        nullif(regexp_replace(
            regexp_replace(COLUMNS(* EXCLUDE (id, website, url)), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), '')
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
)
SELECT
    website, url,
    arg_max(COLUMNS(* EXCLUDE (id, website, url)), id),
    min(id) AS first_id, max(id) AS last_id, count(*) AS sightings
FROM sightings
GROUP BY website, url
