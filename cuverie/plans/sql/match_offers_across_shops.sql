WITH offers AS (
    SELECT
        id, website,
        nullif(regexp_replace(
            regexp_replace(COLUMNS(['winery', 'name', 'ranking', 'vintage']),
                '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), '')
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY website, url)
), texts AS (
    SELECT
        id, website, vintage, winery,
        regexp_replace(name, '\([^)]*\)', ' ', 'g') AS name,
        concat_ws(' ', winery, ranking, vintage) AS omitted
    FROM offers
), words AS (
    SELECT
        id, website, vintage,
        regexp_extract_all(
            replace(replace(replace(strip_accents(lower(COLUMNS('winery|name|omitted'))),
                'œ', 'oe'), 'æ', 'ae'), 'ß', 'ss'),
            '[a-z0-9]+')
    FROM texts
), keyed AS (
    SELECT
        id, website,
        array_to_string(winery, ' ') AS winery_key,
        array_to_string([word FOR word IN name IF NOT list_contains(omitted, word)], ' ') AS name_key,
        try_cast(regexp_extract(vintage, '^[0-9]{4}$') AS INTEGER) AS vintage_year
    FROM words
)
SELECT *, min(id) OVER wine AS wine_id, CAST(count(DISTINCT website) OVER wine AS INTEGER) AS shops
FROM keyed
WHERE winery_key <> '' AND name_key <> '' AND vintage_year IS NOT NULL
WINDOW wine AS (PARTITION BY winery_key, name_key, vintage_year)
