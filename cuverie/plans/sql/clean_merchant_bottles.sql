WITH dotted AS (
    SELECT * REPLACE (replace(price, ',', '.') AS price) FROM crawled_bottles WHERE website = 'merchant'
)
SELECT id AS raw_id, replace(nullif(COLUMNS(* EXCLUDE (id)), ''), '''', ' ')
FROM dotted
