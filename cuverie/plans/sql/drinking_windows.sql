WITH offers AS (
    SELECT
        nullif(regexp_replace(
            regexp_replace(COLUMNS(['color', 'vintage', 'apogee', 'garde']),
                '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), '')
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY website, url)
), windows AS (
    SELECT
        lower(color) AS color,
        [
            CAST(run AS INTEGER) FOR run IN regexp_extract_all(coalesce(apogee, garde), '[0-9]+')
            IF length(run) = 4 AND run BETWEEN '1900' AND '2100'
        ] AS named_years,
        CASE
            WHEN len(named_years) > 1 THEN list_min(named_years)
            WHEN coalesce(apogee, garde) ILIKE '%jusqu%' AND regexp_full_match(vintage, '[0-9]{4}')
                AND vintage >= '1900'
                THEN try_cast(vintage AS INTEGER)
        END AS opens,
        list_max(named_years) AS closes
    FROM offers
), covered AS (
    SELECT *, CAST(unnest(generate_series(opens, closes)) AS INTEGER) AS calendar_year FROM windows
)
SELECT
    calendar_year,
    color,
    count(*) AS ready,
    count(*) FILTER (calendar_year = opens) AS opening,
    count(*) FILTER (calendar_year = closes) AS closing
FROM covered
GROUP BY calendar_year, color
