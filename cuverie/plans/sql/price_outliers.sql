WITH offers AS (
    SELECT
        id,
        nullif(regexp_replace(
            regexp_replace(COLUMNS(['appellation']), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '^(None|NULL|empty)$', ''), ''),
        nullif(try_cast(regexp_extract(
            replace(regexp_replace(price, '[\s\pZ\x0B\x85]|€', '', 'g'), ',', '.'),
                '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS amount
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY website, url)
)
SELECT
    id,
    lower(appellation) AS appellation,
    amount AS price,
    quantile_disc(amount, 0.5) OVER peer_group AS median_price,
    count(*) OVER peer_group AS peers,
    if(amount > median_price, 'high', 'low') AS direction
FROM offers
WHERE offers.appellation IS NOT NULL AND amount IS NOT NULL
WINDOW peer_group AS (PARTITION BY lower(offers.appellation))
QUALIFY peers >= 5 AND amount NOT BETWEEN median_price / 8 AND median_price * 8
