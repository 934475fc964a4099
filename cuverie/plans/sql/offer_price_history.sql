WITH priced AS (
    SELECT
        website, url, id,
        nullif(try_cast(regexp_extract(
            replace(regexp_replace(price, '[\s\pZ\x0B\x85]|€', '', 'g'), ',', '.'),
                '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS amount
    FROM crawled_bottles
    WHERE website IS NOT NULL AND url IS NOT NULL
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY website, url ORDER BY id)
            - row_number() OVER (PARTITION BY website, url, amount ORDER BY id) AS run
    FROM priced
    WHERE amount IS NOT NULL
)
SELECT
    website, url,
    CAST(row_number() OVER history AS INTEGER) AS period_no,
    amount AS price,
    lag(amount) OVER history AS previous_price,
    min(id) AS from_id,
    lead(min(id)) OVER history AS until_id,
    count(*) AS sightings
FROM runs
GROUP BY website, url, amount, run
WINDOW history AS (PARTITION BY website, url ORDER BY min(id))
