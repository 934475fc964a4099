WITH cells AS (
    SELECT website, field, raw, regexp_replace(raw, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS trimmed
    FROM crawled_bottles UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (id, website))))
)
SELECT
    website,
    field,
    count(*) FILTER (raw IS NULL) AS nulls,
    count(*) FILTER (trimmed = '') AS blanks,
    count(*) FILTER (trimmed = 'None') AS none_texts,
    count(*) FILTER (trimmed = 'NULL') AS null_texts,
    count(*) FILTER (trimmed = 'empty') AS empty_texts,
    count(*) FILTER (trimmed = '-') AS dashes,
    count(*) FILTER (trimmed NOT IN ('', 'None', 'NULL', 'empty', '-')) AS filled,
    count(DISTINCT trimmed) FILTER (trimmed NOT IN ('', 'None', 'NULL', 'empty', '-')) AS distinct_filled,
    CAST(max(length(raw)) AS INTEGER) AS max_chars
FROM cells
GROUP BY website, field
