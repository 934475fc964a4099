WITH compact AS (
    SELECT
        id,
        replace(regexp_replace(COLUMNS(['price', 'bottle_size', 'alcool', 'vintage']),
            '[\s\pZ\x0B\x85]', '', 'g'), ',', '.')
    FROM crawled_bottles
)
SELECT
    id,
    nullif(try_cast(regexp_extract(replace(price, '€', ''), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS price_eur,
    nullif(try_cast(regexp_extract(lower(bottle_size), '^([0-9]+(\.[0-9]+)?)(l|cl)?$', 1) AS DOUBLE), 0)
        / if(regexp_matches(bottle_size, '[0-9][lL]$'), 1, 100) AS litres,
    try_cast(regexp_extract(alcool, '^([0-9]+(\.[0-9]+)?)([%°]|$)', 1) AS DOUBLE) AS alcohol_percent,
    try_cast(regexp_extract(vintage, '^[0-9]{4}$') AS INTEGER) AS vintage_year,
    price_eur / litres AS price_per_litre
FROM compact
